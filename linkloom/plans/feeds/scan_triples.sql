-- uses: delivered_facts
SELECT subject, predicate, object FROM delivered_facts
