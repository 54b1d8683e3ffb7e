"""URL filtering by rules, and by character models where no rule fits.

A rule names a host and the beginning of a path, and allows or blocks them. The
URLs that rules decide teach two variable-order Markov models of characters, one
of allowed and one of blocked URLs. Any other URL is judged by the difference of
its log-likelihoods per character, compared with a threshold calibrated on rule
decisions that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import find, mixed, row_sums, text_slices

#: Longest context, in bytes, that a character is predicted from.
ORDER = 5
#: How many sightings the next shorter context's prediction weighs as.
BACKOFF_WEIGHT = 2.0
#: URLs per verdict that the models are learned from, about.
URLS_PER_VERDICT = 20_000
CALIBRATION_PART = 5

_PAD, _END = 1, 2


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path begins like this."""

    allow: bool
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allow``; else null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(urls: pa.Array) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """(first row, hashes of the 0 to ORDER + 1 bytes that end at each byte, offsets)."""
    for first, data, offsets in text_slices(urls):
        sizes = np.diff(offsets) + 1
        rows = np.concatenate(([0], np.cumsum(sizes)))
        data = np.insert(data, offsets[1:], _END)
        place = np.arange(len(data)) - np.repeat(rows[:-1], sizes)
        code = np.zeros(len(data), np.uint64)
        grams = [np.full(len(data), mixed(np.array([1], np.uint64))[0])]
        for back in range(ORDER + 1):
            byte = np.full(len(data), _PAD, np.uint64)
            byte[back:] = data[:len(data) - back]
            byte[place < back] = _PAD
            code = code | (byte << np.uint64(8 * back))
            grams.append(mixed(code * np.uint64(16) + np.uint64(back + 2)))
        yield first, grams, rows


@dataclass(frozen=True)
class UrlModel:
    """Counts of byte strings in allowed and blocked URLs, and the verdict's threshold."""

    keys: np.ndarray
    seen: np.ndarray
    threshold: float = 0.0

    def difference(self, urls: pa.Array) -> np.ndarray:
        """log P(allowed) - log P(blocked) per character; the end counts as one."""
        out = np.zeros(len(urls))
        for first, grams, rows in _grams(urls):
            counts = [self.seen[find(self.keys, g)] for g in grams]
            total = np.zeros(rows[-1])
            for side, sign in ((0, 1), (1, -1)):
                p = np.full(rows[-1], 1 / 256)
                for size in range(ORDER + 1):
                    # The context of a byte is the gram of ``size`` bytes that ends before it.
                    # That of a URL's first byte is as frequent as the end of a URL.
                    context = counts[0][:, side]
                    if size:
                        context = np.roll(counts[size][:, side], 1)
                        context[rows[:-1]] = counts[1][rows[1] - 1, side]
                    p = (counts[size + 1][:, side] + BACKOFF_WEIGHT * p) / (
                        np.maximum(context, counts[size + 1][:, side]) + BACKOFF_WEIGHT)
                total += sign * np.log(p)
            out[first:first + len(rows) - 1] = row_sums(total, rows) / np.diff(rows)
        return out


def fit_url_model(urls: DataFrame, url_col: str, allow_col: str) -> UrlModel:
    """Learn from URLs with a known verdict (boolean ``allow_col``).

    Each verdict gives about ``URLS_PER_VERDICT`` distinct URLs, chosen by a hash,
    so the model's size does not grow with the table. If a verdict has no URL,
    every other URL gets the verdict that has some, or is allowed.
    """
    urls = urls.select(F.col(url_col).alias("url"), F.col(allow_col).alias("allow")).where(
        "url is not null and allow is not null").distinct()
    sizes = {r["allow"]: r["count"] for r in urls.groupBy("allow").count().collect()}
    if len(sizes) < 2:
        only = next(iter(sizes), True)
        return UrlModel(np.zeros(0, np.uint64), np.zeros((1, 2)), -1.0 if only else 1.0)
    share = F.when(F.col("allow"), min(1.0, URLS_PER_VERDICT / sizes[True])).otherwise(
        min(1.0, URLS_PER_VERDICT / sizes[False]))
    draw = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) / (1 << 20)
    fold = F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(CALIBRATION_PART))
    sample = urls.where(draw < share).select("url", "allow", fold.alias("fold"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocked = 1 - batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, grams, rows in _grams(batch.column(0)):
                side = np.repeat(blocked[first:first + len(rows) - 1], np.diff(rows))
                names, where = np.unique(np.concatenate(grams), return_inverse=True)
                seen = np.bincount(where * 2 + np.tile(side, len(grams)), minlength=2 * len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(seen[0::2]), pa.array(seen[1::2])],
                    names=["key", "allowed", "blocked"])

    table = (sample.where("fold > 0").select("url", "allow")
             .mapInArrow(count, "key long, allowed long, blocked long").groupBy("key")
             .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
             .where("allowed + blocked > 1").toPandas())
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    seen = np.vstack([table[["allowed", "blocked"]].to_numpy(float)[order], np.zeros((1, 2))])
    model = UrlModel(keys[order], seen)
    held = sample.where("fold = 0").select("url", "allow").toPandas()
    if held["allow"].nunique() < 2:
        return model
    value = model.difference(pa.array(held["url"], pa.string()))
    order = np.argsort(value)
    value, allow = value[order], held["allow"].to_numpy(bool)[order]
    # Each threshold's share of wrong verdicts, either side counting the same.
    wrong = (np.concatenate(([0], np.cumsum(allow))) / allow.sum()
             + 1 - np.concatenate(([0], np.cumsum(~allow))) / (~allow).sum())
    # Of the thresholds that do best, the one nearest to an even likelihood.
    low = np.nextafter(np.concatenate(([-np.inf], value)), np.inf)
    high = np.concatenate((value, [np.inf]))
    nearest = np.clip(0.0, low, high)[wrong == wrong.min()]
    return replace(model, threshold=float(nearest[np.abs(nearest).argmin()]))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict of every row: id, ``host``, ``path``, ``rule``, ``verdict``, ``difference``.

    The longest fitting rule decides; ``rule`` is its host and path. Otherwise
    ``rule`` is null and the models decide by host and path. A URL that is null or
    has no ``://`` has an empty host and path and is judged as an empty text.
    Repeated rows get the same verdict. Other columns are ignored.
    """
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    parts = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    text = F.concat("host", "path")
    model = fit_url_model(parts.select(text.alias("url"), F.col("found.allow").alias("allow")),
                          "url", "allow")

    @F.arrow_udf("double")
    def difference(urls: pa.Array) -> pa.Array:
        return pa.array(model.difference(urls))

    allow = F.coalesce(F.col("found.allow"), F.col("difference") >= model.threshold)
    return parts.withColumn("difference", difference(text)).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.when(allow, "allow").otherwise("block").alias("verdict"), "difference")
