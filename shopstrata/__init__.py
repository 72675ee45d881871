"""Customer analytics for online shops on Apache Spark.

``plans`` and ``streaming`` contain the jobs, each a function that takes a session and a data directory. Jobs are built
from the DataFrame transformations in ``operators``, the column expressions in ``functions`` and the readers and writers
in ``sources``.
"""

__version__ = "0.1.0"
