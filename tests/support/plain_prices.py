"""Sequential reference implementations of the price sync and the bulletin load."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.plain_market import parse_integer, number

BULLETIN_TITLE = "Boletín diario de precios mayoristas"
MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null"}


def round_to_cents(price: float | None) -> Decimal | None:
    if price is None or abs(Decimal(repr(price))) >= Decimal("99999999.995"):
        return None
    return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def get_rejection_reason(row: dict, price: float | None) -> str | None:
    if any(len(row[name] or "") > 255 for name in ("product_name", "city_name")):
        return "text_too_long"
    return (
        "price_overflow"
        if price is not None and round_to_cents(price) is None
        else None
    )


def price_key(row: dict) -> tuple | None:
    key = (row["product_code"], row["city_name"], row["capture_date"])
    return None if None in key else key


def parse_date(year: object, month: object, day_of_month: object) -> date | None:
    try:
        return date(int(year), int(month), int(day_of_month))
    except ValueError:
        return None


def parse_response_records(response: dict) -> list[dict] | None:
    """Parse the records in a response, or return None if its XML is malformed."""
    try:
        elements = minidom.parseString(response["envelope"] or "").getElementsByTagName(
            "return"
        )
    except ExpatError:
        return None
    records = []
    for index, element in enumerate(elements):
        raw_fields = {
            child.nodeName: "".join(part.data for part in child.childNodes) or None
            for child in reversed(element.childNodes)
        }
        code, date_text, price = map(
            raw_fields.get, ("codProducto", "fechaCaptura", "precioPromedio")
        )
        date_match = re.match(r"(\d{4})-(\d\d)-(\d\d)", date_text or "")
        parsed_fields = {
            "product_code": parse_integer(code),
            "capture_date": date_match and parse_date(*date_match.groups()),
            "average_price": number(price),
        }
        pairs = zip((code, date_text, price), parsed_fields.values())
        records.append(
            {
                "response_id": response["response_id"],
                "record_idx": index,
                **parsed_fields,
            }
            | {
                "product_name": raw_fields.get("producto"),
                "city_name": raw_fields.get("ciudad"),
            }
            | {
                "unreadable": any(
                    text is not None and value is None for text, value in pairs
                )
            }
        )
    return records


def get_response_status(records: list[dict] | None) -> str:
    if not records:
        return "malformed" if records is None else "empty"
    if any(record["unreadable"] for record in records):
        return "bad_value"
    if any(get_rejection_reason(record, record["average_price"]) for record in records):
        return "unfit"
    keys = list(filter(None, map(price_key, records)))
    return "ok" if len(keys) == len(set(keys)) else "repeated_key"


def get_accepted_records(responses: list[dict]) -> list[tuple[dict, dict]]:
    """Return a (table row, response) pair for each record of a valid response, in fetch order."""
    accepted = []
    for response in sorted(
        responses, key=lambda r: (r["fetched_at"], r["response_id"])
    ):
        records = parse_response_records(response)
        for record in records if get_response_status(records) == "ok" else []:
            row = {
                n: record[n]
                for n in ("product_code", "product_name", "city_name", "capture_date")
            }
            accepted.append(
                (
                    row | {"average_price": round_to_cents(record["average_price"])},
                    response,
                )
            )
    return accepted


def sync_prices(existing_rows: list[dict], responses: list[dict]) -> list[dict]:
    """Return the price table after upserting accepted records. Inserted rows have a null id."""
    table = [dict(row) for row in existing_rows]
    by_key = {}
    for row in table:
        by_key.setdefault(price_key(row), []).append(row)
    for record, response in get_accepted_records(responses):
        key = price_key(record)
        if key is None or key not in by_key:
            table.append({"id": None})
            by_key[key] = table[-1:]
        for row in by_key[key]:
            row.update(record, created_at=response["fetched_at"])
    return table


def is_bulletin(name: str) -> bool:
    return name.endswith(".xls") and "/" not in name


class ParsedSheet:
    """A landing file parsed into cells, prices and a validation verdict."""

    def __init__(self, file: dict) -> None:
        self.name = file["file_name"]
        self.modified_at = file["modified_at"]
        try:
            text = (file["content"] or b"").decode()
        except UnicodeDecodeError:
            text = ""
        self.lines = [line.split("\t") for line in re.split(r"\r?\n", text)]
        self.cells = {
            (row, column): cell
            for row, line in enumerate(self.lines)
            for column, cell in enumerate(line)
            if cell not in NULL_MARKERS
        }
        self.date = self._date()
        has_title = self.cells.get((0, 0)) == BULLETIN_TITLE
        labels = self._labels() if has_title else {}
        product_column = next(
            (column for column, label in labels.items() if label == "Precio $/Kg"), None
        )
        self.melted = (
            [] if product_column is None else self._melt(labels, product_column)
        )
        self.prices = self._prices() if self.date else []
        checks = {
            "undecodable": text,
            "wrong_title": has_title,
            "no_product_header": product_column is not None,
            "no_date": self.date,
            "no_prices": self.prices,
        }
        self.verdict = next(
            (error for error, passed in checks.items() if not passed), "ok"
        )

    def _date(self) -> date | None:
        match = re.search(
            r"([0-9][0-9]?) de (\w+) de ([0-9]{4})", self.cells.get((1, 0), "")
        )
        if not match or match[2].lower() not in MONTHS.split():
            return None
        return parse_date(
            match[3], MONTHS.split().index(match[2].lower()) + 1, match[1]
        )

    def _labels(self) -> dict[int, str]:
        labels, seen, header = {}, Counter(), [None] * 3
        for column in range(max(map(len, self.lines))):
            header = [self.cells.get((row, column), header[row]) for row in range(3)]
            if header[:2] == [BULLETIN_TITLE, self.cells.get((1, 0))] and (
                label := header[2]
            ):
                labels[column] = f"{label}.{seen[label]}" if seen[label] else label
                seen[label] += 1
        return labels

    def _melt(self, labels: dict[int, str], product_column: int) -> list[dict]:
        return [
            {
                "source_file": self.name,
                "row_idx": row,
                "col_idx": column,
                "product_name": self.cells[row, product_column].rstrip("* "),
                "city_name": label.removesuffix(".1"),
                "metric": "variation" if label.endswith(".1") else "price",
                "value": self.cells.get((row, column)),
            }
            for column, label in labels.items()
            for row in range(3, len(self.lines))
            if column != product_column and (row, product_column) in self.cells
        ]

    def _prices(self) -> list[dict]:
        metrics_by_key = {}
        for cell in self.melted:
            if cell["value"] is not None:
                metrics = metrics_by_key.setdefault(
                    (cell["product_name"], cell["city_name"]), {}
                )
                metrics.setdefault(cell["metric"], number(cell["value"]))
        return [
            {"source_file": self.name, "product_name": product, "city_name": city}
            | {"report_date": self.date, "variation": None, **values}
            for (product, city), values in sorted(metrics_by_key.items())
            if values.get("price") is not None
        ]


def read_sheets(files: list[dict]) -> list[ParsedSheet]:
    """Parse the landing files that are bulletins and return them sorted by file name."""
    sheets = [ParsedSheet(file) for file in files if is_bulletin(file["file_name"])]
    return sorted(sheets, key=lambda sheet: sheet.name)


class WholesaleLoad:
    """The wholesale table after loading sheets sequentially. Inserted rows have a null id."""

    def __init__(self, existing_rows: list[dict], sheets: list[ParsedSheet]) -> None:
        self.table = list(existing_rows)
        self.outcomes = []
        self.files = {}
        rows_by_key = {self.key(row): row for row in existing_rows}
        for sheet in sheets:
            outcomes = []
            for row in sheet.prices:
                matched_row = rows_by_key.get(self.key(row))
                outcome = "skipped"
                if matched_row:
                    reason = (
                        "earlier_file"
                        if matched_row["id"] is None
                        else "already_stored"
                    )
                elif reason := get_rejection_reason(row, row["price"]):
                    outcome = "rejected"
                else:
                    outcome = "inserted"
                    self.table.append(
                        row | {"id": None, "price": round_to_cents(row["price"])}
                    )
                    rows_by_key[self.key(row)] = self.table[-1]
                outcomes.append(
                    row | {"outcome": outcome, "reason": reason, "holder": matched_row}
                )
            counts = Counter(row["outcome"] for row in outcomes)
            status = "completed_with_errors" if counts["rejected"] else "success"
            self.files[sheet.name] = {
                "status": status if outcomes else "failed",
                "row_count": counts["inserted"] if outcomes else None,
                "outcomes": outcomes,
            }
            self.outcomes += outcomes

    @staticmethod
    def key(row: dict) -> tuple:
        return row["product_name"], row["city_name"], row["report_date"]
