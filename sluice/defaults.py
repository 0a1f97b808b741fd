"""Values that give the cleaners their shipped behaviour.

Each is also an argument of the functions that use it, so a deployment can
change it without code changes.
"""

# Key of the nested object whose entries are lifted into the flat record.
CONTAINER_KEY = "uri_args"
# Key that names a record's event type.
TYPE_KEY = "do"
# Label of a record without a type key, in the fixed and the evolving cleaner.
FIXED_MISSING_LABEL = "null"
EVOLVING_MISSING_LABEL = "NoType"
# Value the fixed cleaner writes for a missing or empty declared field.
FIXED_FILL = "null"
# Separators of landed rows and published messages.
FIXED_SEPARATOR = ","
EVOLVING_SEPARATOR = "\u0001"
PAIR_ARROW = " -> "
# Text between a label and its column list in a schema change line.
CHANGE_MARKER = " Scheme Update:"
# A key may become a learned column only if all of it matches this class.
VALID_KEY_CLASS = "[0-9a-zA-Z_-]"
# Landing window and micro-batch length, in seconds.
WINDOW_SECONDS = 150
BATCH_SECONDS = 5
# Prefix of the evolving cleaner's landing folders.
EVOLVING_PATH_PREFIX = "adlog"

# Columns that identify one Kafka record.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Rejection reasons, in the order they are tested.
REASON_MALFORMED = "malformed_json"
REASON_MISSING_ARGS = "missing_args"
REASON_NULL_VALUE = "null_value"
