"""Keep documents whose characters and frequent words look like a language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.llm.names import packed
from grimoire.llm.statistics import CLASSES, COUNTS, describe_block, letter_words, repeated_words
from grimoire.llm.textarrays import Block, per_block
from grimoire.session import shared_dir

#: Shorter documents fail in any case.
LEAST_WORDS = 20
#: More repeated words than this fail, in percent.
MOST_REPEATED = 30
#: Largest Jensen-Shannon distance (base 2, 0 to 1) of the character classes, and from how many words on it counts.
CLASS_DISTANCE, CLASS_WORDS = 0.25, 50
#: The same for frequent words, whose shares need longer texts to settle.
WORD_DISTANCE, WORD_WORDS = 0.35, 100

#: So many of its most frequent words stand for a language, which needs so many documents for a reference.
FREQUENT_WORDS, LEAST_DOCUMENTS = 20, 20


def jensen_shannon(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Distance of each row's distribution to another one; rows without counts are at distance 1."""
    totals = one.sum(axis=1, keepdims=True)
    p, q = one / np.maximum(totals, 1), other / max(other.sum(), 1e-300)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(axis=1)

    distance = np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))
    return np.where(totals[:, 0] > 0, distance, 1.0)


def _count_words(rows: pa.RecordBatch, block: Block) -> dict:
    """Per language, the sum of each word's shares of the documents that pass the base rules; for the null word, their number."""
    repeated = block.sums(repeated_words(block, block.word_hashes()), block.word_bounds)
    usable = ~_base_failed(block.word_counts, repeated)
    names = rows.column("lang").dictionary_encode()
    languages = names.indices.to_numpy()
    words = letter_words(rows.column("text"))
    hashes, owners = words.word_hashes(), words.word_owners()
    found = {"lang": [], "word": [], "share": []}
    for at, name in enumerate(names.dictionary.to_pylist()):
        chosen = usable & (languages == at)
        inside = chosen[owners]
        different, which = np.unique(hashes[inside], return_inverse=True)
        shares = np.bincount(which, 1 / block.word_counts[owners[inside]], minlength=len(different))
        found["lang"].append(pa.array([name] * (len(different) + 1), pa.string()))
        found["word"].append(pa.concat_arrays([pa.array([None], pa.int64()), pa.array(different.view(np.int64))]))
        found["share"].append(pa.array(np.append(chosen.sum(), shares).astype(float)))
    return {name: pa.concat_arrays(parts) for name, parts in found.items()}


def frequent_words(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Hashes of the FREQUENT_WORDS of every language in ``docs(lang, text)``, in order, and their mean shares.

    Every document counts alike, but for those that fail the base rules. A
    language with fewer than LEAST_DOCUMENTS has none.
    """
    shares = docs.mapInArrow(per_block("text", _count_words), "lang string, word long, share double")
    shares = shares.groupBy("lang", "word").agg(F.sum("share").alias("share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.isnotnull("word"), F.desc("share"), "word"))
    rows = shares.withColumn("place", place).where(F.col("place") <= FREQUENT_WORDS + 1).collect()
    counts = {row.lang: row.share for row in rows if row.word is None}
    found = {}
    for lang in sorted(lang for lang, count in counts.items() if count >= LEAST_DOCUMENTS):
        words = [(row.word, row.share / counts[lang]) for row in rows if row.lang == lang and row.word is not None]
        hashes = np.array([word for word, _ in words], dtype=np.int64).view(np.uint64)
        order = np.argsort(hashes)
        found[lang] = hashes[order], np.array([share for _, share in words], dtype=float)[order]
    return found


def word_distances(texts: pa.Array, n_words: np.ndarray, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Distance of each text's frequent words to those of the nearest language; 0 without any language."""
    words = letter_words(texts)
    hashes, owners = words.word_hashes(), words.word_owners()
    known = [reference for reference in references.values() if len(reference[0])]
    if not known:
        return np.zeros(len(texts))
    every = np.unique(np.concatenate([names for names, _ in known]))
    hit = every[np.minimum(np.searchsorted(every, hashes), len(every) - 1)] == hashes
    hashes, owners = hashes[hit], owners[hit]
    nearest = np.full(len(texts), np.inf)
    for names, shares in known:
        at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
        same = names[at] == hashes
        counts = np.bincount(owners[same] * len(names) + at[same], minlength=len(texts) * len(names)).reshape(len(texts), -1)
        reference = _with_rest(shares[None], np.ones(1))[0]
        nearest = np.minimum(nearest, jensen_shannon(_with_rest(counts, n_words).astype(float), reference))
    return nearest


def class_references(described: DataFrame, languages: list[str]) -> list[np.ndarray]:
    """Mean shares of character classes in each of the languages, from the documents that pass the base rules."""
    letters = F.aggregate("classes", F.lit(0).cast("long"), lambda total, n: total + n)
    shares = [F.avg(F.col("classes")[at] / letters) for at in range(len(CLASSES))]
    usable = described.where(~F.col("base_failed") & _language().isin(languages))
    return [np.array(row[1:], dtype=float) for row in usable.groupBy(_language()).agg(*shares).collect()]


def _language(column: str = "lang"):
    """A document's language; those without one are a group of their own."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _with_rest(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Add what is not a frequent word. Words without blanks between them may make the sum exceed it."""
    return np.column_stack([common, np.maximum(total - common.sum(axis=1), 0)])


def _base_failed(n_words, n_repeat_words):
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


#: What ``judge_documents`` adds to a table.
MADE = (*COUNTS, "classes", "base_failed", "class_distance", "word_distance", "kept")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Apply the rules to every whole text of ``docs(text, lang)``.

    Returns the other columns, the counts of ``describe_documents``,
    ``base_failed``, the distances ``class_distance`` and ``word_distance`` to the
    nearest language's reference, and ``kept``. Every value of ``lang`` with
    LEAST_DOCUMENTS that pass the base rules has a reference, made from all of
    them. Documents of other languages are judged by the base rules alone, since
    nothing says what their language looks like. Texts below a distance's length
    guard are not judged by it. A null text has no words and fails. Input columns
    with the names of results are replaced.
    """
    shared_dir(docs.sparkSession)
    texts = F.col("text").cast("string").alias("text")
    references = frequent_words(docs.select(_language().alias("lang"), texts))

    def describe(rows: pa.RecordBatch, block: Block) -> dict:
        distances = word_distances(rows.column("text"), block.word_counts, references)
        return describe_block(rows, block) | {"word_distance": pa.array(distances)}

    rows = docs.select(packed(docs, ["text", *MADE]), texts)
    counts = [F.lit(0).cast("long").alias(name) for name in COUNTS]
    schema = rows.select("row", *counts, F.array().cast("array<bigint>").alias("classes"), F.lit(0.0).alias("word_distance")).schema
    described = rows.mapInArrow(per_block("text", describe), schema).select("row.*", *COUNTS, "classes", "word_distance")
    described = described.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words"))).checkpoint()
    letters = class_references(described, list(references))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column("classes").flatten().to_numpy().reshape(len(batch), -1).astype(float)
            distances = np.min([jensen_shannon(classes, reference) for reference in letters], axis=0) if letters else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(distances), batch.column("word_distance")], ["row", "class_distance", "word_distance"]
            )

    row = packed(described, ["classes", "word_distance"])
    rows = described.select(row, "classes", "word_distance")
    distant = rows.mapInArrow(measure, rows.select("row", F.lit(0.0).alias("class_distance"), "word_distance").schema)
    words = F.col("row.n_words")
    strange = (words >= CLASS_WORDS) & (F.col("class_distance") > CLASS_DISTANCE)
    strange |= (words >= WORD_WORDS) & (F.col("word_distance") > WORD_DISTANCE)
    strange &= _language("row.lang").isin(list(references))
    return distant.select("row.*", "class_distance", "word_distance", (~F.col("row.base_failed") & ~strange).alias("kept"))
