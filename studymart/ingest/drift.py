"""Profile the source's JSON structure, including undeclared fields, to detect schema drift early."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions import unusual_json
from studymart.ingest.pages import drop_superseded_responses
from studymart.model.types import DATE, LONG, TEXT, struct_type
from studymart.sources.executors import ship_library

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
    type(None): "null",
}
_COUNTS_SCHEMA = struct_type(
    ingest_date=DATE, path=TEXT, json_type=TEXT, occurrences=LONG, page_count=LONG
)


def profile_json_paths(replies: DataFrame) -> DataFrame:
    """Count the occurrences of each (JSON path, type) pair, and the pages containing it, per ingest date.

    Paths look like ``studies[].protocolSection.designModule``. The traversal runs in Python because it must handle
    arbitrary nesting and distinguish the literals ``120`` and ``120.0``. Tasks emit only aggregated counts.
    """
    ship_library(replies.sparkSession)
    return (
        drop_superseded_responses(replies)
        .select("ingest_date", "body")
        .mapInArrow(_count_paths_in_batches, _COUNTS_SCHEMA)
        .groupBy("ingest_date", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("page_count").alias("page_count"),
        )
    )


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, page_counts = Counter(), Counter()
        for ingest_date, body in zip(batch["ingest_date"].to_pylist(), batch["body"]):
            counts = {
                (ingest_date, *key): count
                for key, count in _count_path_types(_parse_page(body.as_py())).items()
            }
            occurrences.update(counts)
            page_counts.update(counts.keys())
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        rows = [
            (
                ingest_date,
                path.encode(errors="replace").decode(),
                json_type,
                count,
                page_counts[ingest_date, path, json_type],
            )
            for (ingest_date, path, json_type), count in occurrences.items()
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), names=_COUNTS_SCHEMA.names)


def _parse_page(body: str | None) -> dict:
    """Parse the body as a page of studies, returning ``{}`` if invalid. Numbers are only reliable for their type."""
    try:
        page = unusual_json.load(body or "", parse_int=len)
    except ValueError:
        return {}
    return (
        page if isinstance(page, dict) and isinstance(page.get("studies"), list) else {}
    )


def _count_path_types(page: dict) -> Counter:
    counts = Counter()
    stack = [(key, [value]) for key, value in page.items()]
    while stack:
        path, values = stack.pop()
        for value_type, count in Counter(map(type, values)).items():
            counts[path, _JSON_TYPES[value_type]] += count
        children_by_key, array_elements = defaultdict(list), []
        for value in values:
            if type(value) is dict:
                for key, child in value.items():
                    children_by_key[key].append(child)
            elif type(value) is list:
                array_elements += value
        stack += [
            (f"{path}.{key}", children) for key, children in children_by_key.items()
        ]
        if array_elements:
            stack.append((f"{path}[]", array_elements))
    return counts
