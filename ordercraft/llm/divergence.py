"""How the vocabulary of each source differs from the other sources of its language.

Terms are counted in numpy before anything is shuffled. Those of up to eight bytes become one
64-bit number and those of up to sixteen two, which a radix sort orders; longer ones are sorted as bytes, in
buckets of similar length. Equal terms then lie side by side, and runs are counted. Shares are
integers in billionths, so that results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.steps import Steps
from ordercraft.llm.words import parts_of

#: Bytes of text whose terms are counted before their counts are sent on.
COUNTED_AT_ONCE = 1 << 24
#: Shares per term and source that are worked out at once.
CELLS_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, the first word counting most: one pass for every 16 bits that vary."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        varies = int(np.bitwise_or.reduce(word) ^ np.bitwise_and.reduce(word)) if len(word) else 0
        for shift in range(0, 64, 16):
            if varies >> shift & 0xFFFF:
                order = order[np.argsort((word[order] >> np.uint64(shift)).astype(np.uint16), kind="stable")]
    return order


def _differs(rows: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first does."""
    changed = rows[1:] != rows[:-1]
    return np.concatenate(([True], changed.any(axis=1) if changed.ndim > 1 else changed))


def count_terms(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms, their groups, occurrences and documents, a bucket of term lengths at a time.

    `group` tells each text's group; texts of a group must be next to each other.
    """
    buffer = np.frombuffer(b" ".join(texts) + bytes(17), np.uint8)
    inside = _IN_TERM[buffer]
    buffer = _LOWER[buffer]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    # The eight bytes from any position as one number; terms hold no zero byte, so zeros can fill them up.
    eight = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))
    fill = np.array([0] + [-1 << 64 - 8 * n & 0xFFFFFFFFFFFFFFFF for n in range(1, 9)], np.uint64)
    width = 8
    while True:
        chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 8 else 0)))
        first, size, text = starts[chosen], sizes[chosen], text_of[chosen]
        if len(chosen):
            if width <= 16:
                words = [eight[first + at].astype(np.uint64) & fill[np.clip(size - at, 0, 8)] for at in range(0, width, 8)]
                order = radix_order(words)
                terms = np.stack([word[order] for word in words], axis=1)
            else:
                at = np.arange(width)
                letters = np.where(at < size[:, None], buffer[np.minimum(first[:, None] + at, len(buffer) - 1)], 0).astype(np.uint8)
                terms = letters.view(f"S{width}").ravel()
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
            new_term = _differs(terms)
            new_run = new_term | _differs(group[text[order]])
            runs = np.flatnonzero(new_run)
            found = terms[runs]
            letters = (found.astype(">u8") if width <= 16 else found).view(np.uint8).reshape(len(runs), width)
            lengths = np.count_nonzero(letters, axis=1)
            names = pa.StringArray.from_buffers(len(runs), pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                                                pa.py_buffer(letters[letters != 0]))
            yield (names, group[text[order]][runs], np.diff(np.append(runs, len(order))),
                   np.add.reduceat((new_term | _differs(text[order])).astype(np.int64), runs))
        if width >= sizes.max(initial=0):
            return
        width *= 2


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms by language and source, for as many texts at once as fit in memory."""
    def sent(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        names = table.select(["lang", "source"]).to_pylist()
        groups = sorted({(r["lang"], r["source"]) for r in names})
        number = {g: i for i, g in enumerate(groups)}
        group = np.array([number[r["lang"], r["source"]] for r in names])
        order = np.argsort(group, kind="stable")
        texts = table.column("text").cast(pa.binary()).to_pylist()
        langs, sources = (pa.array([g[k] for g in groups], pa.string()) for k in (0, 1))
        for terms, of, n, n_docs in count_terms([texts[i] for i in order.tolist()], group[order]):
            yield pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(of)), "source": sources.take(pa.array(of)), "term": terms,
                                              "n": n, "n_docs": n_docs})

    held, size = [], 0
    for part in (part for batch in batches for part in parts_of(batch, "text")):
        held.append(part)
        size += part.column("text").nbytes
        if size >= COUNTED_AT_ONCE:
            yield from sent(held)
            held, size = [], 0
    if held:
        yield from sent(held)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), exact for numbers below 2**53: a division in three steps of three digits."""
    share, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts
    whole, rest = np.divmod(rest, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return 1 + whole * 10**9 + share


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each kept term: its part of the divergence of all pairs of sources, summed by batch, and where it is overused."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(table.column("lang")).to_pylist():
            own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
            sources = [s["source"] for s in own.column("sources")[0].as_py()]
            totals = np.array([s["n"] for s in own.column("sources")[0].as_py()]) + own.column("n_terms")[0].as_py()
            all_total = own.column("n_all")[0].as_py() + own.column("n_terms")[0].as_py()
            rows = max(1, CELLS_AT_ONCE // len(sources))
            for first in range(0, own.num_rows, rows):
                part = own.slice(first, rows).combine_chunks()
                lists = part.column("counts").chunk(0)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                cells = lists.flatten()
                counts = np.zeros((len(part), len(sources)), np.int64)
                at = pc.index_in(cells.field("source"), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
                counts[row, at] = cells.field("n").to_numpy(zero_copy_only=False)
                p = shares(counts + 1, totals)
                for i, source in enumerate(sources):
                    value = ((p[:, [i]] - p) ** 2 // p).sum(axis=0)
                    yield _result(lang, source, "pair", pa.array(sources, pa.string()), value)
                q = shares(counts.sum(axis=1, keepdims=True) + 1, all_total)
                for i, source in enumerate(sources):
                    used = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q[:, 0]))
                    terms = part.column("term").chunk(0).take(pa.array(used))
                    yield _result(lang, source, "term", terms, (p[used, i] - q[used, 0]) ** 2 // q[used, 0])


def _result(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([text] * len(items), pa.string()) for text in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values)], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the term shares of every source with those of the other sources and of its whole language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z as a-z. A language keeps the V terms that at least
    `min_docs` of its documents hold. With N occurrences of kept terms, a source gives a term that occurs `count`
    times the share p = 1 + floor(10**9 * (count + 1) / (N + V)). The difference of p from another share q is
    floor((p - q)**2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value first, then by item).
    Part `pair` has each other source of the language, with the differences from its shares summed over all kept terms. Part
    `term` has the `top_terms` terms that the source uses oftenest beyond their share in the whole language.

    Null texts, languages and sources count as empty text. A source without kept terms has shares
    too, so it differs from others; a language without any kept term gives differences of 0. Repeated rows are documents of
    their own. No rows give no rows. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "source-divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, n_docs long").groupBy(
        "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    kept = steps.keep(counted.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts")).where(F.col("n_docs") >= min_docs))

    occurring = docs.select("lang", "source").distinct()
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = steps.keep(occurring.join(totals, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")))
    languages = steps.keep(sources.groupBy("lang").agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("n_all")).join(
        kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang"))

    found = steps.keep(kept.join(languages, "lang").select("lang", "term", "counts", "sources", "n_all", "n_terms").mapInArrow(
        _divergences, "lang string, source string, part string, item string, value long"))
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    summed = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)
