"""flightlens: flight punctuality and route-network analytics on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or writes tables
through Spark), so the same code runs on a laptop session and on a cluster.

Subpackages
-----------
sources    reading the flight, carrier and airport tables; CSV and report sinks
functions  column expressions: delay-text parsing, calendar labels
operators  reusable relational building blocks: joins, delay means, rankings,
           route-graph algorithms, approximate summaries, data quality, models
plans      named analyses and end-to-end jobs over a folder of tables
streaming  Structured Streaming jobs over a landing folder of delivered files
"""

__version__ = "0.1.0"
