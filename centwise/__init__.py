"""centwise: Spark jobs for cent-exact money allocation, rate lookups, word counts and typed file I/O.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame → DataFrame
operators), ``sources`` (tables, file formats, feeds, stand-in data), ``streaming``
(Structured Streaming jobs) and ``plans`` (jobs over a folder of input tables).
Importing the package creates no Spark session.
"""

__version__ = "0.1.0"
