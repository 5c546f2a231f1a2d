"""Parse the SMS delivery log."""

from pyspark.sql import DataFrame

from firmograph.functions.json_text import restore_json_value
from firmograph.functions.sql import literal, snake_case
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.parsing import with_document

# The standard fields of a message.
MESSAGE_FIELDS = (
    "mobile",
    "channelId",
    "customerId",
    "smUuid",
    "ctime",
    "batchId",
    "content",
    "deliverResultReal",
)


def project_messages(delivery_log: DataFrame) -> DataFrame:
    """Extract the standard fields of each ``raw_line`` as strings; all null for a malformed line."""
    field_names = ", ".join(map(literal, MESSAGE_FIELDS))
    value_expr = restore_json_value("document[name]")
    parsed = with_document(delivery_log, "raw_line")
    return with_pushdown_barrier(
        parsed, texts=f"transform(array({field_names}), name -> {value_expr})"
    ).selectExpr(
        *(f"texts[{i}] AS {snake_case(name)}" for i, name in enumerate(MESSAGE_FIELDS))
    )
