"""Fixed schemas of the stored tables and of the records between jobs.

Tables are always read with these schemas: no inference, and only the
fields a job uses reach the scan (Spark prunes nested fields too).
"""

from pyspark.sql import types as T

# Raw posts as landed from the feed.
STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
            T.StructField("indices", T.ArrayType(T.IntegerType())),
        ]))),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Input-topic messages: cleaned posts as UTF-8 JSON plus attributes.
TOPIC_MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

# Bodies received by the map server's push endpoint.
PUSH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Output-topic messages: category envelopes with the producer's order.
RESULT_MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("data", T.BinaryType()),
])

# Map views asking for clusters.
VIEWPORT_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("zoom", T.DoubleType()),
])

TABLES = {
    "statuses": STATUS,
    "topic_messages": TOPIC_MESSAGE,
    "push_requests": PUSH_REQUEST,
    "result_messages": RESULT_MESSAGE,
    "viewport_requests": VIEWPORT_REQUEST,
}

HASHTAG = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("key", T.StringType()),
])

# A cleaned post, as the listener publishes it.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

SCORE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("score", T.LongType()),
])

WINDOW_LABEL = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
])

# The output of one analytics result, for any of the three categories.
RESULT_OUTPUT = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("window", WINDOW_LABEL),
    T.StructField("snapshot", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("collection", T.ArrayType(SCORE)),
])

ENVELOPE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("output", RESULT_OUTPUT),
])

POINT_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])
