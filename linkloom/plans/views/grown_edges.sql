SELECT src, dst FROM stored_edges UNION SELECT src, dst FROM delivered_edges
