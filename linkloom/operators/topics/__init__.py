"""Operators on a topic model: weights (period, topic_id, term_id, weight).

A topic is identified by its id and its period, since ids are reused each year for different themes. Most
operators take the model in the form returned by `model.stage_topic_vectors`.
"""
