"""Document quality: counting rules, then a likelihood ratio against trusted text.

Every text's byte n-grams are hashed into buckets.  Two multinomials over the
buckets are estimated, one from trusted documents and one from the whole raw
corpus; a document's score is its log-likelihood ratio between the two per
n-gram.  Symbol noise, shouting and table debris consist of n-grams that the
trusted text hardly has, so they score far below ordinary prose of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import map_texts

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Documents are rejected below this log-likelihood ratio per n-gram (natural logarithm).
MIN_SCORE = -0.12


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each 3-byte sequence of a UTF-8 text."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    codes = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


def word_counts(text: str) -> dict[str, int]:
    """The counts that the quality rules use; see :func:`assess`."""
    raw = text.encode("utf-8", "replace")
    found = raw.split()  # splits bytes at exactly the ASCII white space
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return {"n_words": len(found),
            "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(found)}


def repeated_words(found: list[bytes], window: int = 5) -> int:
    """Words inside windows that occur at least twice in the text, the first time included."""
    n = len(found) - window + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = (rolled ^ each[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    repeats = np.zeros(n, bool)
    repeats[order[1:][same]] = repeats[order[:-1][same]] = True
    starts = np.flatnonzero(repeats)
    edge = np.zeros(len(found) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def trusted_sample(labels: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` doc_ids labelled as good quality, chosen by a hash of the id."""
    return (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))


def ngram_weights(docs: DataFrame, labels: DataFrame, trusted: int = 20_000) -> np.ndarray:
    """log(trusted / raw) per bucket, over every n-gram of every document.

    A document counts once for each of its n-grams, so a few very long ones
    don't tilt the figures towards their language.
    The trusted side comes from at most ``trusted`` labelled documents, whose
    ids are small enough to send to every executor.  Add-one smoothing on the
    trusted side is spread as the raw corpus is, so a bucket without trusted
    evidence is not pushed to either side by rarity alone.  Without any
    trusted text all weights are zero.
    """
    good = trusted_sample(labels, trusted).withColumn("is_trusted", F.lit(True))
    flagged = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", "is_trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, is_good in zip(*batch.columns):
                found = np.unique(ngram_buckets((text.as_py() or "").encode("utf-8", "replace")))
                raw[found] += 1
                if is_good.as_py():
                    target[found] += 1
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "raw": raw[used], "target": target[used]})

    counts = (flagged.mapInArrow(count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    p_raw = (raw + 1) / (raw + 1).sum()
    p_target = (target + BUCKETS * p_raw) / (target.sum() + BUCKETS)
    return np.log(p_target / p_raw).astype(np.float32)


def assess(docs: DataFrame, labels: DataFrame, trusted: int = 20_000, min_score: float = MIN_SCORE) -> DataFrame:
    """Judge every document (doc_id, text) by the counting rules and the likelihood ratio.

    Returns per row: doc_id; n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 5-word windows found at least twice);
    base_failed (under 10 words, or over a fifth of them repeated); score,
    the log-likelihood ratio per n-gram; kept.  A null or empty text has no
    words and fails; texts under three bytes score 0.
    """
    weights = ngram_weights(docs, labels, trusted)

    def judge(ids: list, texts: list[str]) -> dict[str, list]:
        out = pd.DataFrame([word_counts(t) for t in texts]).to_dict("list") if texts else {}
        score = [float(weights[ngram_buckets(b)].mean()) if len(b) > 2 else 0.0
                 for b in (t.encode("utf-8", "replace") for t in texts)]
        failed = [n < 10 or 100 * r > 20 * n for n, r in zip(out["n_words"], out["n_repeat_words"])]
        return {"doc_id": ids, **out, "base_failed": failed, "score": score,
                "kept": [not f and s >= min_score for f, s in zip(failed, score)]}

    return map_texts(docs, "doc_id", "text",
                     "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, score double, kept boolean", judge)


def keep_good(docs: DataFrame, labels: DataFrame, trusted: int = 20_000, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that :func:`assess` keeps, with all their columns."""
    weights = ngram_weights(docs, labels, trusted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [passes(t.as_py() or "", weights, min_score) for t in batch.column("text")]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def passes(text: str, weights: np.ndarray, min_score: float) -> bool:
    """Whether one text passes the counting rules and the likelihood ratio."""
    found = text.encode("utf-8", "replace").split()
    if len(found) < 10 or 100 * repeated_words(found) > 20 * len(found):
        return False
    return float(weights[ngram_buckets(text.encode("utf-8", "replace"))].mean()) >= min_score
