"""Drops lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: the number of
tokens leads to a branch, the first tokens to a leaf. Tokens with digits are
variable fields from the start. Within a leaf, lines that agree except in one
quarter of their remaining tokens share a template, in which that quarter is
variable too. So a notice with another name, date or count in it is found,
while ordinary sentences, which agree in far less, are left alone.

In rows of tables and logs the digits are the content. Lines with more than one
token with digits for every two without therefore have no variable fields, and
recur only where all their tokens do.

A template's first document, the one with the smallest id, keeps its lines;
every later document loses them. Only hashes of templates are shuffled, a
template shared by very many documents is reduced to its first document before
the shuffle, and the join back is one that adaptive execution can split.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, written
from talkreach.llm.text import (
    U64, WHITE_SPACE, byte_values, free_name, mix, row_slices, stretch_hashes, text_buffer, word_hashes,
)

LEADING_TOKENS = 3
QUARTERS = 4
WORDS_A_NUMBER = 2


def line_templates(data, offsets, values, min_tokens: int, min_variable_tokens: int):
    """(template, row, line number) of the lines of some rows; a line can have several templates."""
    feeds = np.flatnonzero(data[int(offsets[0]):int(offsets[-1])] == 10) + int(offsets[0]) + 1
    feeds = feeds[~np.isin(feeds, offsets)]  # nothing follows a row's last line feed
    starts = np.sort(np.concatenate([offsets[:-1][np.diff(offsets) > 0], feeds]))
    row = np.searchsorted(offsets, starts, "right") - 1
    words, first, numbers = word_hashes(data, np.append(starts, offsets[-1]), values, mark_digits=True)
    count = np.diff(first)
    before = np.concatenate([[0], np.cumsum(numbers)])
    n_numbers = before[first[1:]] - before[first[:-1]]
    worded = count - n_numbers >= WORDS_A_NUMBER * n_numbers
    words[numbers & np.repeat(worded, count)] = 1
    line = np.arange(len(starts)) - np.searchsorted(starts, offsets)[row]
    long = np.flatnonzero(count >= min_tokens)
    a, b, n = first[long], first[long + 1], count[long]
    head = np.minimum(a + LEADING_TOKENS, b)
    leaf = stretch_hashes(words, a, head) + mix(n.astype(U64))
    cuts = [head + (b - head) * q // QUARTERS for q in range(QUARTERS + 1)]
    parts = [mix(stretch_hashes(words, cuts[q], cuts[q + 1]) + U64(q)) for q in range(QUARTERS)]
    whole = leaf + sum(parts[1:], parts[0])
    templates, lines = [mix(whole)], [long]
    varied = (n >= min_variable_tokens) & worded[long]
    for q in range(QUARTERS):
        templates.append(mix((whole - parts[q])[varied] + U64(q + 1)))
        lines.append(long[varied])
    at = np.concatenate(lines)
    return np.concatenate(templates).view(np.int64), row[at], line[at]


def recurring_lines(docs: DataFrame, min_tokens: int = 3, min_variable_tokens: int = 12) -> DataFrame:
    """(doc_id, version, lines): numbers of the lines to drop from each document.

    ``version`` is a hash of the text. Lines with fewer than ``min_tokens``
    tokens have no template, those with fewer than ``min_variable_tokens`` only
    the one in which tokens with digits vary, and those that are mostly numbers
    only the one in which nothing does.
    """
    values = byte_values(WHITE_SPACE)

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for a, b in row_slices(offsets):
                template, row, line = line_templates(data, offsets[a:b + 1], values, min_tokens, min_variable_tokens)
                at = pa.array(row + a)
                yield pa.RecordBatch.from_arrays([pa.array(template), batch.column(0).take(at), batch.column(1).take(at), pa.array(line)],
                                                 ["template", "doc_id", "version", "line"])

    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = written(texts.mapInArrow(run, "template long, doc_id long, version long, line long"), "line-templates")
    first = lines.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = lines.join(first.select("template", "first"), "template").where("doc_id > first")
    # A group holds lines of one document, which one row holds anyway.
    return later.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 3, min_variable_tokens: int = 12) -> DataFrame:
    """``docs`` with their recurring lines removed, and ``dropped_lines``, how many those were.

    All columns and rows stay; a text of which every line recurs becomes empty,
    a null text stays null. Rows with the same doc_id are one document, so they
    do not make a line recur. An existing dropped_lines column is replaced.
    """
    docs = docs.drop("dropped_lines")
    found = recurring_lines(docs, min_tokens, min_variable_tokens)
    joined = docs.join(found, (docs["doc_id"] == found["doc_id"]) & (F.xxhash64(docs["text"]) == found["version"]), "left")
    names = [*docs.columns, "dropped_lines"]
    place = names.index("text")

    def run(batches):
        for batch in batches:
            dropped = batch.column(batch.num_columns - 1)
            texts, counts = batch.column(place).to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False)):
                gone = set(dropped[int(i)].as_py())
                texts[i] = "\n".join(t for k, t in enumerate(texts[i].split("\n")) if k not in gone)
                counts[i] = len(gone)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=names)

    schema = docs.select("*", F.lit(0).cast("long").alias("dropped_lines")).schema
    return joined.select(*[docs[c] for c in docs.columns], found["lines"].alias(free_name(docs, "lines"))).mapInArrow(run, schema)


def run_drop_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that an earlier document already has."""
    return drop_recurring_lines(documents(spark, tables)).select("doc_id", "text", "dropped_lines")
