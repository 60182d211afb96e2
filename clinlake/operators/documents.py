"""Operators on whole documents of any depth: the fields they hold, masked copies, and records to hand out.

Which fields a document has is not known beforehand, so it cannot be declared as a schema; two operators walk through
the parsed document inside the task.  What they return grows with the fields or is one row per document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.fhir import UUID_PREFIX, json_object_ok, materialise, single_object, with_wrapped
from clinlake.operators.ordered import sequence_within
from clinlake.operators.silver import latest_version_key
from clinlake.session import checkpointed

MOST_FIELDS = 100_000  # remembered in a task before they are handed on
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def fields_of(document: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of everything inside a parsed document; ``[]`` stands for the elements of a list."""
    found, open_values = set(), [("", document)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, item) for key, item in value.items()]
        else:
            inner = [(f"{path}[]", item) for item in value]
        for at, item in inner:
            found.add((at, JSON_TYPES.get(type(item), "number")))
            if isinstance(item, (dict, list)):
                open_values.append((at, item))
    return found


def _number(text: str) -> dict:
    """The digits and the exponent of a JSON number, equal for equal values however they are written."""
    mantissa, _, exponent = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    short = digits.rstrip("0")
    return {"": [text.startswith("-"), short, int(exponent or 0) - len(fraction) + len(digits) - len(short)] if short else 0}


def content_hash(text: str) -> str:
    """Equal for documents that say the same: key order, white space, escapes and the form of numbers don't matter."""
    document = json.loads(text, parse_int=_number, parse_float=_number)
    return hashlib.sha256(json.dumps(document, sort_keys=True).encode()).hexdigest()


def load_changes(raw: DataFrame) -> DataFrame:
    """Per batch and resource type, how many resources are new, changed, unchanged or merely repeated.

    Batches follow each other in the order of their ids.  Within one, the newest copy of a resource counts, and is compared
    with the copy of the last batch before that has one; further copies are ``repeated``.  ``unusable`` rows do not parse
    or have no id.
    """
    key = ["resource_type", "resource_id"]
    usable = json_object_ok("raw_json") & F.coalesce(F.col("resource_id") != "", F.lit(False))
    rows = checkpointed(materialise(raw, "usable", F.coalesce(usable, F.lit(False))))
    newest = rows.where("usable").groupBy("batch_id", *key).agg(F.max_by("raw_json", latest_version_key()).alias("raw_json"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([content_hash(text) for text in batch.column("raw_json").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], hashes], ["batch_id", *key, "content"])

    copies = newest.mapInArrow(hashed, "batch_id string, resource_type string, resource_id string, content string")
    earlier = Window.partitionBy(*key).orderBy("batch_id")  # one row per batch
    before = F.lag("content").over(earlier)
    compared = copies.select("batch_id", "resource_type", F.when(before.isNull(), "new").when(
        before == F.col("content"), "unchanged").otherwise("changed").alias("state"))
    states = ("new", "changed", "unchanged")
    counted = compared.groupBy("batch_id", "resource_type").agg(*[F.count_if(F.col("state") == s).alias(s) for s in states])
    totals = rows.groupBy("batch_id", "resource_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(~F.col("usable")).alias("unusable"))
    names = ("row_count", "unusable", *states)
    both = totals.unionByName(counted, allowMissingColumns=True).groupBy("batch_id", "resource_type").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return both.withColumn("repeated", F.expr("row_count - unusable - new - changed - unchanged"))


def field_inventory(raw: DataFrame) -> DataFrame:
    """Every (resource_type, path, json_type) of the documents that parse, with the number of documents and their batches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, list] = {}

        def rows() -> pa.RecordBatch:
            keys, values = [list(c) for c in zip(*seen, strict=True)], [list(c) for c in zip(*seen.values(), strict=True)]
            return pa.RecordBatch.from_arrays([*[pa.array(c, pa.string()) for c in keys], pa.array(values[0], pa.int64()),
                                               *[pa.array(c, pa.string()) for c in values[1:]]], names)

        for batch in batches:
            for kind, batch_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                for path, json_type in fields_of(json.loads(text)):
                    key = (kind, path.encode("utf-8", "replace").decode(), json_type)
                    if key not in seen:
                        seen[key] = [1, batch_id, batch_id]
                    else:
                        known = seen[key]
                        known[0] += 1
                        known[1], known[2] = min(known[1], batch_id), max(known[2], batch_id)
            if len(seen) > MOST_FIELDS:
                yield rows()
                seen.clear()
        if seen:
            yield rows()

    names = ["resource_type", "path", "json_type", "documents", "first_batch", "last_batch"]
    parsed = raw.where(json_object_ok("raw_json")).select("resource_type", F.coalesce("batch_id", F.lit("")).alias("batch_id"), "raw_json")
    counted = parsed.mapInArrow(
        count, "resource_type string, path string, json_type string, documents long, first_batch string, last_batch string")
    return counted.groupBy(*names[:3]).agg(
        F.sum("documents").alias("documents"), F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))


# Keys of a document's top level that are left out of its masked copy.
REMOVED = ("telecom", "contact", "photo", "text")
REMOVED_FROM_ADDRESS = ("line", "city", "postalCode", "text")
HASHED = ("family", "given", "value")
PEOPLE = ("subject", "patient", "requester", "individual")


def hashed(value):
    """SHA-256 of a text, or of each text in a list; other values stay."""
    if isinstance(value, str):
        return hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()
    return [hashed(item) for item in value] if isinstance(value, list) else value


def _objects(value) -> list[dict]:
    return [item for item in (value if isinstance(value, list) else [value]) if isinstance(item, dict)]


def mask_document(document: dict) -> dict:
    """``document`` without readable personal data, changed in place."""
    for key in REMOVED:
        document.pop(key, None)
    for item in _objects(document.get("name")):
        item.pop("text", None)
    for item in _objects(document.get("name")) + _objects(document.get("identifier")):
        item.update({key: hashed(item[key]) for key in HASHED if key in item})
    for item in _objects(document.get("address")):
        for key in REMOVED_FROM_ADDRESS:
            item.pop(key, None)
    open_values: list = [document]
    while open_values:
        value = open_values.pop()
        if isinstance(value, dict):
            for key in PEOPLE:
                for person in _objects(value.get(key)):
                    person.pop("display", None)
                    if key == "requester" and isinstance(person.get("reference"), str):
                        person["reference"] = hashed(person["reference"].replace(UUID_PREFIX, ""))
            open_values.extend(value.values())
        elif isinstance(value, list):
            open_values.extend(value)
    return document


def mask_documents(raw: DataFrame) -> DataFrame:
    """``resource_type``, ``resource_id``, ``batch_id`` and ``masked_json`` of every row whose document parses.

    File names are left out: they hold patients' names.  Patient ids stay, so masked documents can still be joined.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = [json.dumps(mask_document(json.loads(text))) for text in batch.column("masked_json").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(masked, pa.string())], batch.schema.names)

    rows = raw.where(json_object_ok("raw_json")).select(
        "resource_type", "resource_id", "batch_id", F.col("raw_json").alias("masked_json"))
    return rows.mapInArrow(mask, rows.schema)


PAGE = 100


def _owner(wrapped: Column) -> Column:
    """The patient that a resource belongs to: its subject, else its patient."""
    named = [F.try_variant_get(wrapped, f"$[0].{key}.reference", "string") for key in ("subject", "patient")]
    return F.when(F.col("resource_type") == "Patient", F.col("resource_id")).otherwise(
        F.replace(F.coalesce(*named), F.lit(UUID_PREFIX), F.lit("")))


def patient_bundles(raw: DataFrame, patients: DataFrame, page_size: int = PAGE) -> DataFrame:
    """The latest copy of everything about each known patient, as bundles of at most ``page_size`` resources.

    A patient's resources are numbered across tasks and gathered page by page, so a very long record never meets in one task.
    Only their keys are numbered: each document is sent once to meet its other copies and once to its page.
    """
    checked = with_wrapped(raw.where(F.col("resource_id") != ""), "raw_json")
    # As one value, keys with a missing type are equal too.
    copies = checked.where(single_object("raw_json", F.col("_w"))).groupBy(F.struct("resource_type", "resource_id").alias("resource"))
    owned = copies.agg(F.max_by(_owner(F.col("_w")), latest_version_key()).alias("patient_id")).join(
        patients.select("patient_id").distinct(), "patient_id", "left_semi")
    numbered = sequence_within(owned, ["patient_id"], [F.col("resource").asc()], "seq", rows_distinct=True)
    totals = numbered.groupBy("patient_id").agg(F.max("seq").alias("total"))
    places = numbered.join(totals, "patient_id").select(
        "resource", "patient_id", "seq", (F.floor((F.col("seq") - 1) / page_size) + 1).cast("int").alias("page"),
        F.ceil(F.col("total") / page_size).cast("int").alias("pages"))
    documents = copies.agg(F.max(latest_version_key())["raw_json"].alias("raw_json"))
    entry = F.struct("seq", F.concat(F.lit('{"resource":'), F.col("raw_json"), F.lit("}")).alias("entry"))
    # Sorted on both sides: by the estimates of parsed columns, the documents would look small enough to broadcast.
    bundles = documents.join(places.hint("merge"), "resource").groupBy("patient_id", "page", "pages").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"))
    return bundles.select(
        "patient_id", "page", "pages", F.size("entries").alias("resource_count"),
        F.concat(F.lit('{"resourceType":"Bundle","type":"collection","entry":['),
                 F.array_join(F.transform("entries", lambda e: e["entry"]), ","), F.lit("]}")).alias("bundle"))
