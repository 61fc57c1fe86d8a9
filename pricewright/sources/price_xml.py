"""Parse SOAP responses from the food price service."""

from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, udf

from pricewright.functions.dates import written_date
from pricewright.functions.evaluation import with_columns_no_pushdown
from pricewright.functions.numbers import parse_integer, parse_number

RECORD_TAG = "return"

# Maps a record's child elements to output columns.
RECORD_ELEMENTS = {
    "codProducto": "product_code",
    "producto": "product_name",
    "ciudad": "city_name",
    "fechaCaptura": "capture_date",
    "precioPromedio": "average_price",
}
RECORD_COLUMNS = tuple(RECORD_ELEMENTS.values())
RECORDS_SCHEMA = (
    "array<struct<" + ", ".join(f"{name}: string" for name in RECORD_COLUMNS) + ">>"
)

_PARSERS = {
    "product_code": parse_integer,
    "capture_date": written_date,
    "average_price": parse_number,
}


def flatten_responses(
    responses_df: DataFrame, record_tag: str = RECORD_TAG
) -> DataFrame:
    """Flatten responses into one typed row per record.

    A response without records yields one row with a null ``record_idx``. ``malformed`` flags a
    response that is not well-formed XML. A code, date or price that is present but cannot be
    parsed becomes null, and its record is flagged as ``unreadable``.
    """
    raw_df = responses_df.withColumn(
        "records", _parse_records(col("envelope"), record_tag)
    ).selectExpr(
        "response_id",
        "fetched_at",
        "records IS NULL AS malformed",
        "posexplode_outer(records) AS (record_idx, text)",
    )
    columns = {name: col(f"text.{name}") for name in RECORD_COLUMNS}
    columns |= {name: parse(columns[name]) for name, parse in _PARSERS.items()}
    has_parse_error = " OR ".join(
        f"text.{name} IS NOT NULL AND {name} IS NULL" for name in _PARSERS
    )
    return with_columns_no_pushdown(raw_df, columns).selectExpr(
        "* EXCEPT (text)", f"{has_parse_error} AS unreadable"
    )


def _parse_records(envelope: Column, record_tag: str) -> Column:
    """Parse an envelope into records of string fields, in document order; null if malformed.

    Uses expat because ``from_xml`` requires the path to the records and accepts trailing text,
    while ``xpath`` fails the job on a single malformed document. Arrow is disabled so that a
    worker buffers a hundred envelopes at a time rather than thousands.
    """

    @udf(RECORDS_SCHEMA, useArrow=False)
    def read_records(text: str | None) -> list[tuple[str | None, ...]] | None:
        return _parse_envelope(text, record_tag)

    return read_records(envelope)


def _parse_envelope(
    text: str | None, record_tag: str
) -> list[tuple[str | None, ...]] | None:
    parser = ElementTree.XMLPullParser(["start-ns", "start"])
    try:
        parser.feed(text or "")
        parser.close()
        events = list(parser.read_events())
    except ElementTree.ParseError:
        return None
    # An unprefixed element has either no namespace or a default namespace.
    declarations = (item for event, item in events if event == "start-ns")
    namespaces = ["", *(f"{{{uri}}}" for prefix, uri in declarations if not prefix)]
    child_tags = {
        ns + record_tag: [ns + name for name in RECORD_ELEMENTS] for ns in namespaces
    }
    return [
        tuple(item.findtext(name) or None for name in child_tags[item.tag])
        for event, item in events
        if event == "start" and item.tag in child_tags
    ]
