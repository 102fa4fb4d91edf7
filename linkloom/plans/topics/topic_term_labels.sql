SELECT period, topic_id, weight, term FROM topic_weights JOIN vocabulary ON term_id = id
