"""Pure-Python reference implementation of CSV parsing and the load rules."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from storefront.schema import LOAD_ORDER, MONEY, Field, Table


def split(text: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting is invalid."""
    cells, in_quotes = [""], False
    for char in text.removesuffix("\r"):
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += char
    fields = [cell[1:-1].replace('""', '"') if '"' in cell else cell for cell in cells]
    requoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    return (
        fields
        if all(
            '"' not in cell or cell == quoted for cell, quoted in zip(cells, requoted)
        )
        else None
    )


def value(text: str, field: Field):
    if text in ("", "\\N"):
        return field.default if text == "" else None
    if field.type == "string":
        return text
    if field.type in ("date", "timestamp_ntz"):
        parsed = (date if field.type == "date" else datetime).fromisoformat(text)
        if str(parsed)[:19] == text:
            return parsed
        raise ValueError(text)
    parts = text.removeprefix("-").split(".", 1 if field.type == MONEY else 0)
    if all(part.isascii() and part.isdigit() for part in parts):
        if field.type == "int" and -(2**31) <= int(text) < 2**31:
            return int(text)
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=5000)
        )
        if field.type == MONEY and abs(amount) < 10**8:
            return amount
    raise ValueError(text)


def check_line(text: str, table: Table) -> tuple[str | None, dict]:
    cells, fields = split(text), table.file_fields
    if cells is None or len(cells) != len(fields):
        return "malformed", {}
    try:
        record = {field.name: value(cell, field) for cell, field in zip(cells, fields)}
    except ValueError:
        return "bad_value", {}
    if any(field.required and record[field.name] is None for field in fields):
        return "missing", record
    if any(f.max_length and len(record[f.name] or "") > f.max_length for f in fields):
        return "too_long", record
    return None, record


def reference_load_table(
    lines: list[dict], table: Table, parent_keys: set | None = None
):
    """Return the load outcome for each line ID and the loaded records."""
    outcomes, loaded = {}, {}
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if line["target_table"] == table.name and line["line_no"] != 1:
            outcome, record = check_line(line["line_text"], table)
            key = record.get(table.key, line["line_id"])
            if (
                not outcome
                and parent_keys is not None
                and record[table.parent.key] not in parent_keys
            ):
                outcome = "orphan"
            outcomes[line["line_id"]] = outcome or (
                "duplicate" if key in loaded else "loaded"
            )
            if outcomes[line["line_id"]] == "loaded":
                loaded[key] = record | {"line_id": line["line_id"]}
    return outcomes, list(loaded.values())


def reference_load_warehouse(lines: list[dict]):
    """Return ``(line_id, target_table, outcome)`` rows and the loaded records for each table."""
    data_lines = [
        x for x in lines if x["line_no"] != 1 and x["line_text"].removesuffix("\r")
    ]
    outcomes, tables = {}, {}
    for table in (table for group in LOAD_ORDER for table in group):
        parent_keys = table.parent and {
            row[table.parent.key] for row in tables[table.parent]
        }
        table_outcomes, loaded = reference_load_table(data_lines, table, parent_keys)
        if table.generated_key:
            loaded = [
                {table.key: surrogate_key} | row
                for surrogate_key, row in enumerate(loaded, 1)
            ]
        tables[table] = loaded
        outcomes |= table_outcomes
    rows = [
        (
            line["line_id"],
            line["target_table"],
            outcomes.get(line["line_id"], "malformed"),
        )
        for line in data_lines
    ]
    return rows, tables


def clean_record(record: dict, table: Table) -> dict:
    dirty_columns = [name for name in table.labels if "\r" in (record[name] or "")]
    return record | {
        name: record[name].replace("\r", "").strip(" ") for name in dirty_columns
    }
