"""Builders for small test input tables. All data is synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seamwise.sources.tables import SCHEMAS

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def timestamp_at(hours: float = 0) -> datetime:
    return datetime(2026, 1, 1) + timedelta(hours=hours)


def arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or a DDL string. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, records), SCHEMAS.get(schema, schema)
    )


def append_input_file(data_dir: Path, name: str, records: Iterable[dict]) -> None:
    """Append one Parquet part file to an input table's folder."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, records),
        folder / f"part-{len(list(folder.iterdir())):03d}.parquet",
    )


def chunk(
    chunk_idx: int,
    start: int,
    values: Sequence,
    term: str = "tea",
    dataset_id: int = 1,
    fetched: float = 0,
) -> list[dict]:
    """Build `chunk_readings` rows for consecutive days from `day(start)`, with `loaded_at` equal to `fetched_at`."""
    common_fields = {
        "dataset_id": dataset_id,
        "chunk_idx": chunk_idx,
        "term": term,
        **_timestamp_fields(fetched),
    }
    return [
        {**common_fields, "obs_date": day(start + i), "raw_value": _format_cell(value)}
        for i, value in enumerate(values)
    ]


def weekly(
    values: Sequence, term: str = "tea", dataset_id: int = 1, fetched: float = 0
) -> list[dict]:
    """Build `weekly_readings` rows for consecutive Sundays, starting with the first Sunday after `MONDAY`."""
    common_fields = {
        "dataset_id": dataset_id,
        "term": term,
        **_timestamp_fields(fetched),
    }
    return [
        {**common_fields, "ref_date": day(7 * i + 6), "raw_value": _format_cell(value)}
        for i, value in enumerate(values)
    ]


def dataset(
    dataset_id: int,
    terms: Sequence = ("tea",),
    first: int = 0,
    last: int = 11,
    **others,
) -> dict:
    plan_fields = {
        "start_date": day(first),
        "end_date": day(last),
        "chunk_days": 6,
        "overlap_days": 3,
    }
    return {
        "dataset_id": dataset_id,
        "terms": list(terms),
        "created_at": timestamp_at(),
        **plan_fields,
        **others,
    }


def request(
    request_id: int, start: str = "2024-09-29", end: str = "2026-03-15", **others
) -> dict:
    input_fields = {
        "start_text": start,
        "end_text": end,
        "terms_text": "tea",
        "submitted_at": timestamp_at(),
    }
    return {"request_id": request_id, **input_fields, **others}


def export_text(start: int, columns: dict[str, Sequence], step: int = 1) -> str:
    """Build a well-formed CSV export with one line every `step` days from `day(start)`."""
    header = ",".join(
        ["Day" if step == 1 else "Week", *(f"{term}: (Nowhere)" for term in columns)]
    )
    lines = [
        ",".join(map(str, [day(start + step * i), *cells]))
        for i, cells in enumerate(zip(*columns.values()))
    ]
    return "\n".join(["Section: all", "", header, *lines, ""])


def export_file(
    file_id: int,
    text: str | None,
    path: str | None = None,
    bundle_id: int = 1,
    **others,
) -> dict:
    metadata = {
        "bundle_id": bundle_id,
        "file_path": path or f"{file_id}.csv",
        "downloaded_at": timestamp_at(),
    }
    return {"file_id": file_id, "csv_text": text, **metadata, **others}


def bundle(
    bundle_id: int,
    manifest_json: str | None,
    reference_path: str = "weekly.csv",
    **others,
) -> dict:
    file_fields = {"manifest_json": manifest_json, "reference_path": reference_path}
    return {
        "bundle_id": bundle_id,
        "created_at": timestamp_at(),
        **file_fields,
        **others,
    }


def _timestamp_fields(fetched: float) -> dict:
    return {"fetched_at": timestamp_at(fetched), "loaded_at": timestamp_at(fetched)}


def _format_cell(value: object) -> str | None:
    return None if value is None else str(value)
