"""tripstack: Spark jobs for bike-share trips, Q&A post dumps and taxi event streams.

Every job is a composition of DataFrame operators.  Readers and writers live in
``tripstack.sources``, column expressions in ``tripstack.functions``, table
transforms in ``tripstack.operators``, named end-to-end jobs in
``tripstack.plans`` and Structured Streaming jobs in ``tripstack.streaming``.
"""

__version__ = "0.1.0"
