from hypothesis import settings

# Disable deadlines: lazy imports slow down the first example, and Spark may be competing for CPU.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")
