from hypothesis import settings

# Disable deadlines: property tests share the machine with Spark, so their timings are unreliable.
settings.register_profile(
    "corpus", deadline=None, database=None, derandomize=True, max_examples=300
)
settings.load_profile("corpus")
