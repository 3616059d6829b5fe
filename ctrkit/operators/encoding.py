"""Packed training samples: validation, slot projection, buckets, tokens, ids.

A packed sample line is ``user_id \\t requestid \\t combination_un_id \\t
is_click \\t features`` with the features joined by ``\\x02`` in feature-spec
order.  The feature spec (a few hundred rows of configuration) is read to
the driver once and turned into literal arrays, so that every per-line step
is a single ``transform`` over the split values: no explode, join or
shuffle unless a step needs one (vocabulary, embedding lookups).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ctrkit.functions.buckets import FEATURE_COUNT_BOUNDS, bounds_from_table, bucket_index
from ctrkit.functions.cleaning import parse_float32
from ctrkit.functions.signatures import sign_slot_array
from ctrkit.operators.embeddings import as_layer, as_lists, matrix, with_vectors, zero_vector

FIELD_SEP = "\t"
VALUE_SEP = "\x02"
TOKEN_SEP = "\x01\x01"
EMB_DIM = 9
PACKED_FIELDS = ("user_id", "requestid", "combination_un_id", "is_click", "features")


@dataclass(frozen=True)
class Feature:
    pos: int
    name: str
    group: str
    kind: str
    tag: str
    slot: int | None


@dataclass(frozen=True)
class FeatureSpec:
    """The packed layout: every feature by position, and the model's slots."""
    features: tuple[Feature, ...]
    count_bounds: tuple[float, ...] = tuple(float(b) for b in FEATURE_COUNT_BOUNDS)
    ratio_bounds: tuple[float, ...] = ()

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def slots(self) -> tuple[Feature, ...]:
        return tuple(sorted((f for f in self.features if f.slot is not None),
                            key=lambda f: f.slot))

    @classmethod
    def from_tables(cls, feature_spec: DataFrame,
                    bucket_bounds: DataFrame | None = None) -> FeatureSpec:
        rows = (feature_spec.dropDuplicates(["feature_pos"]).orderBy("feature_pos").collect())
        feats = tuple(Feature(r["feature_pos"], r["name"], r["feature_group"], r["kind"],
                              r["tag"], r["slot"]) for r in rows)
        slotted = [f.pos for f in sorted((f for f in feats if f.slot is not None),
                                         key=lambda f: f.slot)]
        if slotted != sorted(slotted):
            raise ValueError("slots must follow the packed feature order")
        if bucket_bounds is None:
            return cls(feats)
        count = bounds_from_table(bucket_bounds, "count") or list(FEATURE_COUNT_BOUNDS)
        ratio = bounds_from_table(bucket_bounds, "ratio")
        return cls(feats, tuple(count), tuple(ratio))

    def slot_meta(self) -> Column:
        """Literal array of (slot, pos, name, kind, tag) in slot order.

        Written as one SQL expression so that building it costs a single
        call, whatever the number of slots.
        """
        items = ", ".join(
            f"named_struct('slot', {f.slot}, 'pos', {f.pos}, 'name', {sql_string(f.name)}, "
            f"'kind', {sql_string(f.kind)}, 'tag', {sql_string(f.tag)})"
            for f in self.slots)
        return F.expr(f"array({items})")

    def slot_mask(self, tag: str | None = None) -> Column:
        """Literal boolean array over positions: True where a slot sits."""
        chosen = {f.pos for f in self.slots if tag is None or f.tag == tag}
        flags = ", ".join("true" if p in chosen else "false"
                          for p in range(1, self.width + 1))
        return F.expr(f"array({flags})")

    def slot_numbers(self) -> Column:
        return F.expr(f"array({', '.join(str(f.slot) for f in self.slots)})")


def sql_string(text: str | None) -> str:
    """A SQL string literal for ``text``."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def float_array(values) -> Column:
    """A literal array<float>, built as one SQL expression."""
    return F.expr("array(" + ", ".join(f"CAST({float(v)!r} AS FLOAT)" for v in values) + ")")


# ------------------------------------------------------------ line parsing

def parse_packed(packed: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines into fields and values; adds counts used for validation."""
    fields = F.split(F.col(line_col), FIELD_SEP, -1)
    df = packed.withColumn("_f", fields)
    feats = F.split(F.get(F.col("_f"), 4), VALUE_SEP, -1)
    return df.select(
        "*",
        F.size("_f").alias("fields"),
        F.get(F.col("_f"), 0).alias("user_id"),
        F.get(F.col("_f"), 1).alias("requestid"),
        F.get(F.col("_f"), 2).alias("combination_un_id"),
        F.get(F.col("_f"), 3).alias("is_click"),
        F.when(F.size("_f") >= 5, feats).alias("features"),
    ).withColumn("value_count", F.when(F.col("fields") >= 5, F.size("features"))).drop("_f")


def classify_lines(parsed: DataFrame, width: int, check_label: bool) -> DataFrame:
    """Add ``status`` ('good' or 'rejected') and ``reason``."""
    reason = (F.when(F.col("fields") != 5, F.lit("fields"))
              .when(F.col("value_count") != width, F.lit("width")))
    if check_label:
        reason = reason.when(~F.coalesce(F.col("is_click").isin("0", "1"), F.lit(False)),
                             F.lit("label"))
    return (parsed.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("good"))
                        .otherwise(F.lit("rejected"))))


def good_lines(packed: DataFrame, width: int, check_label: bool = False) -> DataFrame:
    """Lines with 5 fields and ``width`` values (and a 0/1 label if asked)."""
    return (classify_lines(parse_packed(packed), width, check_label)
            .where(F.col("status") == "good").drop("status", "reason"))


# ------------------------------------------------------------ per-slot values

def slot_values(spec: FeatureSpec, features: Column | None = None) -> Column:
    """The model's slot values, in slot order (which is position order).

    One ``filter`` over the values with a literal position mask: the split
    values are computed once per row and never re-evaluated per slot.
    """
    features = F.col("features") if features is None else features
    mask = spec.slot_mask()
    return F.filter(features, lambda v, i: F.get(mask, i))


def _zipped_slots(spec: FeatureSpec, features: Column | None, parse: bool = True) -> Column:
    """array<struct<v: value, m: slot meta, p: parsed number>> in slot order.

    Numbers are parsed once per element here, so that later lambdas read
    the parsed value instead of re-evaluating the parse at every use
    (expressions inside lambdas share no common subexpressions).
    """
    base = F.arrays_zip(slot_values(spec, features).alias("v"), spec.slot_meta().alias("m"))
    if not parse:
        return base
    return F.transform(base, lambda z: F.struct(
        z["v"].alias("v"), z["m"].alias("m"),
        F.when(z["m"]["kind"] != "categorical", parse_float32(z["v"])).alias("p")))


def bucket_value(value: Column, bounds: tuple[float, ...]) -> Column:
    """Bucket text of a value compared in float32; unreadable or NaN -> '0'."""
    return bucket_parsed(parse_float32(value), bounds)


def bucket_parsed(number: Column, bounds: tuple[float, ...]) -> Column:
    """Bucket text of an already parsed float32 (NULL or NaN -> '0')."""
    return bucket_index(number, bounds, "float").cast("string")


def encoded_slot(spec: FeatureSpec, z: Column) -> Column:
    """A zipped slot's token value: categorical as written, numbers bucketed."""
    return (F.when(z["m"]["kind"] == "count", bucket_parsed(z["p"], spec.count_bounds))
            .when(z["m"]["kind"] == "ratio", bucket_parsed(z["p"], spec.ratio_bounds))
            .otherwise(z["v"]))


def slot_tokens(spec: FeatureSpec, features: Column | None = None) -> Column:
    """One token ``name \\x01\\x01 value`` per slot, values bucketed."""
    return F.transform(_zipped_slots(spec, features), lambda z: F.concat(
        z["m"]["name"], F.lit(TOKEN_SEP), encoded_slot(spec, z)))


def bucketized_slots(spec: FeatureSpec, features: Column | None = None) -> Column:
    """(slot, value, bucket) for the count and ratio slots."""
    numeric = F.filter(_zipped_slots(spec, features),
                       lambda z: z["m"]["kind"].isin("count", "ratio"))
    return F.transform(numeric, lambda z: F.struct(
        z["m"]["slot"].alias("slot"), z["v"].alias("value"),
        encoded_slot(spec, z).alias("bucket")))


def slot_ids(spec: FeatureSpec, features: Column | None = None) -> Column:
    """Slot-form signature ids of the slot values (prefix = slot number)."""
    return sign_slot_array(slot_values(spec, features), spec.slot_numbers())


def signed_features(features: Column | None = None) -> Column:
    """Slot-form signatures of every value, prefix = 1-based position."""
    features = F.col("features") if features is None else features
    return sign_slot_array(features, F.sequence(F.lit(1), F.size(features)))


def request_payload(spec: FeatureSpec, features: Column | None = None) -> Column:
    """The serving request JSON, features routed by tag into three maps."""
    features = F.col("features") if features is None else features
    def routed(tag: str) -> Column:
        chosen = [f for f in spec.slots if f.tag == tag]
        if not chosen:
            return F.create_map().cast("map<string,string>")
        names = F.expr("array(" + ", ".join(sql_string(f.name) for f in chosen) + ")")
        mask = spec.slot_mask(tag)
        return F.map_from_arrays(names, F.filter(features, lambda v, i: F.get(mask, i)))
    body = F.struct(
        F.struct(routed("user").alias("userMap"),
                 routed("ctx").alias("contextMap")).alias("userInfo"),
        F.struct(F.array(F.struct(routed("item").alias("map"))).alias("recall")).alias("map"))
    return F.to_json(body)


# ------------------------------------------------------------ vocab and ids

def explode_tokens(df: DataFrame, spec: FeatureSpec, keys: list[str]) -> DataFrame:
    """One row per (line, slot): ``keys``, ``slot`` and ``token``."""
    slots = spec.slot_numbers()
    return df.select(*keys, F.inline(F.arrays_zip(slots.alias("slot"),
                                                  slot_tokens(spec).alias("token"))))


def build_vocabulary(good: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Distinct tokens with their slot and number of occurrences."""
    return (explode_tokens(good, spec, [])
            .groupBy("token", "slot").agg(F.count(F.lit(1)).alias("occurrences")))


def hash_tokens(tokens: DataFrame, k0: int = 1, k1: int = 2) -> DataFrame:
    """Keyed SipHash ids of a table of distinct ``token`` values."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(LongType())
    def _ids(batch):
        import pandas as pd

        from ctrkit.functions.siphash import feature_ids
        return pd.Series(feature_ids(batch.tolist(), k0, k1))
    return tokens.select("token", _ids(F.col("token")).alias("id"))


def lookup_ids(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Attach the id of the table row whose token equals each token."""
    ids = table.select("token", "id")
    return exploded.join(ids, "token", "left")


def lookup_vectors(good: DataFrame, spec: FeatureSpec, table: DataFrame,
                   keys: list[str], dim: int = EMB_DIM) -> DataFrame:
    """Concatenated slot vectors per line (zeros for unseen tokens), with hits."""
    rows = good.select(F.monotonically_increasing_id().alias("_rid"), *keys, slot_tokens(spec).alias("tokens"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)

    def look_up(samples: pa.Table, places: np.ndarray, words: pa.Table) -> pa.Table:
        vectors = matrix(words["emb"])[places].reshape(len(places), -1)
        hits = words["known"].to_numpy()[places].sum(axis=1).astype(np.int32)
        return samples.select(keys).append_column("model_input", as_lists(vectors)).append_column("hits", pa.array(hits))

    return with_vectors(rows, good.count(), [as_layer(table, dim)], zero_vector(dim), look_up,
                        f"{schema}, model_input array<float>, hits int")


def month_partition(day: Column, end: Column) -> Column:
    """``yyyyMMdd`` of the earlier of the day's month end and ``end``."""
    return F.date_format(F.least(F.last_day(day), end), "yyyyMMdd")
