-- uses: delivered_facts, stored_facts
SELECT subject, predicate, object FROM delivered_facts EXCEPT FROM stored_facts
