"""Explicit schemas for the input tables. The library never uses schema inference."""

BAR_KEY = ("symbol", "open_time")
BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)
BAR_SCHEMA = "symbol string, open_time timestamp, " + ", ".join(
    f"{name} double" for name in BAR_VALUES
)

CITY_PRICE_KEY = ("product_code", "city_name", "capture_date")
WHOLESALE_KEY = ("product_name", "city_name", "report_date")

# The laboratory measurements of a sample, in table column order.
MEASUREMENTS = (
    "alcohol",
    "malic_acid",
    "ash",
    "alcalinity_of_ash",
    "magnesium",
    "total_phenols",
    "flavanoids",
    "nonflavanoid_phenols",
    "proanthocyanins",
    "color_intensity",
    "hue",
    "od_ratio",
    "proline",
)

INPUT_SCHEMAS = {
    "bars": f"{BAR_SCHEMA}, received_at timestamp",
    "kline_pages": "page_id bigint, symbol string, fetched_at timestamp, payload string",
    "score_requests": "request_id bigint, symbol string, received_at timestamp, body string",
    "price_responses": "response_id bigint, fetched_at timestamp, envelope string",
    "staged_prices": (
        "record_id bigint, product_code bigint, product_name string, city_name string, "
        "capture_date date, average_price double"
    ),
    "city_prices": (
        "id bigint, product_code bigint, product_name string, city_name string, "
        "capture_date date, average_price decimal(10,2), created_at timestamp"
    ),
    "landing_files": "file_name string, modified_at timestamp, content binary",
    "landing_workbooks": "file_name string, modified_at timestamp, content binary",
    "wholesale_prices": (
        "id bigint, product_name string, city_name string, report_date date, "
        "price decimal(10,2), variation double, source_file string"
    ),
    "file_ledger": (
        "id bigint, file_name string, status string, processed_at timestamp, "
        "finished_at timestamp, row_count int, error_message string"
    ),
    "wine_samples": (
        "sample_id bigint, delivery_id bigint, "
        + "".join(f"{name} double, " for name in MEASUREMENTS)
        + "target int"
    ),
    "model_runs": (
        "run_id string, experiment string, run_name string, parent_run_id string, status string, "
        "start_time timestamp, end_time timestamp, model_path string"
    ),
    "run_entries": (
        "entry_id bigint, run_id string, kind string, entry_name string, entry_value string, "
        "logged_at timestamp"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names from a DDL schema string formatted like those above."""
    return [column.split()[0] for column in schema.split(", ")]
