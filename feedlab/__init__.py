"""feedlab: recommendation and click-prediction data jobs on Spark.

Every job is a DataFrame-to-DataFrame function: raw feed logs become indexed
training samples, ratings become item similarities and recommendations, text
is mined and classified, click models are trained and compared, and keyed
cell tables and profile streams are maintained, all on Spark SQL, pyspark.ml
and Structured Streaming.
"""

__version__ = "0.1.0"
