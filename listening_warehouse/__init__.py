"""Music-listening warehouse on Spark.

Loads a music app's raw JSON event log and song files into typed staging tables, builds a
star schema (song-play facts plus user, song, artist and time dimensions) and answers
questions about listening activity, all as DataFrame jobs that run unchanged on one machine
or a cluster.

Subpackages:

* ``functions`` - column expressions: event time, JSON value coercion, dense row ids.
* ``sources``   - raw event-log and song-file loaders, strict and quarantining.
* ``operators`` - star-schema transforms, joins and per-listener sequence operators,
  sketches, graph and model jobs.
* ``plans``     - reports and the warehouse pipeline (reset, stage, build, resume, increments).
* ``streaming`` - Structured Streaming versions of the loaders and counters.
* ``jobs``      - one ``(spark, data_dir)`` entry point per published query.
"""

__version__ = "0.1.0"
