"""Finding benchmark items in documents, small edits included.

An item may differ from the text by an error budget of k edits. Of k + 1 pieces
of the item at least one must then stand in the text unchanged, so documents are
searched for all pieces at once, and only places around a piece are verified,
with bit-parallel edit distance (Myers 1999).
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle

#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

MATCH_SCHEMA = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"


def normalise(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def nearest(item: str, text: str) -> tuple[int, int]:
    """Edits between ``item`` and the part of ``text`` nearest to it, and where the first such part ends.

    Bit i of the two integers says whether the distance rises or falls from
    one item character to the next, so each text character costs a few
    operations whatever the item's length.
    """
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, best, end = every, 0, len(item), len(item), 0
    for at, char in enumerate(text, 1):
        same = places.get(char, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | (~(across | up) & every), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = (more << 1) & every, (less << 1) & every
        up, down = less | (~(vertical | more) & every), more & vertical
        if edits < best:
            best, end = edits, at
    return best, end


class ItemFinder:
    """Finds any of a set of benchmark items in a text."""

    def __init__(self, items: Iterable[tuple[int, str]], rate: float) -> None:
        self.items = [(i, x, int(rate * len(x))) for i, text in items if (x := normalise(text))]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[item[a:b]].append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, raw: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the nearest occurrence of each item that ``raw`` holds."""
        text = normalise(raw)
        if not text or not self.items:
            return []
        places: dict[tuple[int, int], int] = {}
        for last, (size, uses) in self.pieces.iter(text):
            for n, offset in uses:
                start = last - size + 1 - offset
                places.setdefault((n, start // (self.items[n][2] + 1)), start)
        found: dict[int, tuple[int, int, int]] = {}
        for (n, _), start in places.items():
            _, item, budget = self.items[n]
            low = max(0, start - 2 * budget)
            window = text[low : start + len(item) + 2 * budget]
            edits, end = nearest(item, window)
            if edits <= budget and (n not in found or edits < found[n][0]):
                _, size = nearest(item[::-1], window[:end][::-1])
                found[n] = (edits, low + end - size, low + end)
        return [(self.items[n][0], edits, *original_span(raw, a, b)) for n, (edits, a, b) in found.items()]


def original_span(raw: str, start: int, end: int) -> tuple[int, int]:
    """Where a span of the normalised text lies in the text itself."""
    at, words = 0, list(re.finditer(r"\S+", raw))
    spans = []
    for word in words:
        size = len(word[0].lower())
        if at + size > start and at < end:
            spans.append((word.start() + max(0, start - at), min(word.end(), word.start() + end - at)))
        at += size + 1
    return spans[0][0], spans[-1][1]


@functools.lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...], rate: float) -> ItemFinder:
    return ItemFinder(items, rate)


def find_items(documents: DataFrame, items: tuple[tuple[int, str], ...], rate: float = EDIT_RATE) -> DataFrame:
    """Search whole texts for ``items``, which every task holds."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items, rate)
        names = ["doc_id", "item_id", "edits", "start", "end"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [(d, *hit) for d, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for hit in finder.find(text.as_py())]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, MATCH_SCHEMA)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, edits, start, end): benchmark items that documents hold, with the place in the text.

    Case and white space don't count. Each row of ``documents`` gives at most
    one row for an item, its nearest occurrence. Null and empty texts hold
    nothing, empty items are found nowhere, and equal items are all reported.
    A benchmark too large for one task's memory is searched for in blocks, each
    in its own pass over the documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    found = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = settle(find_items(documents, tuple(sorted({(r["item_id"], r["text"]) for r in own}, key=repr)), rate), "benchmark-matches")
        found = part if found is None else found.unionByName(part)
    return found
