"""Cut documents into token pieces and pack the pieces into sequences of a fixed capacity.

Packing works on the number of pieces of each length, a table no larger than the capacity. Two whole plans are made:
best-fit decreasing, and bin completion, which takes the longest piece left and fills the room beside it with least
waste. If the better one needs more sequences than a lower bound, branch-and-bound goes over the undominated fillings
of each sequence and leaves out what wastes too much in total to save a sequence. It ends at the lower bound, when
nothing is left to try, or after ``SEARCH_STEPS``; the best plan so far then stands. A filling is used for many
sequences at once, so the work does not grow with the corpus. Pieces are ranked within their length and take the place
that the plan gives their rank.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices
from clusterlab.llm.token_counts import load_tokenizer
from clusterlab.session import cut_lineage

#: How byte-level BPE splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000

#: Rows ranked by one task, about.
ROWS_PER_RANKING = 1_000_000

#: Steps of the search for a plan with fewer sequences than the first ones.
SEARCH_STEPS = 300_000

#: Fillings (how many pieces of each length) and for how many sequences each is used.
Plan = list[tuple[dict[int, int], int]]

_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LATIN = re.compile(r"[\x00-ɏ]*")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class TextIds(dict):
    """Token ids (little-endian, 4 bytes each) of pieces of text, encoded when first asked for."""

    def __init__(self, tokenizer, before: str) -> None:
        import tiktoken

        symbols = _byte_of_symbol()
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in tokenizer.get_vocab().items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.tokenizer, self.before = tokenizer, before

    def __missing__(self, text: str) -> bytes:
        whole = self.before + text
        if _LATIN.fullmatch(whole):
            ids = self.fast.encode(whole, allowed_special="all")
        else:  # newer scripts may be classed otherwise by the faster library
            ids = self.tokenizer.encode(whole, add_special_tokens=False).ids
        out = np.array(ids, dtype="<u4").tobytes()
        if len(text) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = out
        return out


@lru_cache(maxsize=2)
def _text_ids(tokenizer_path: str) -> tuple[TextIds, TextIds]:
    tokenizer = load_tokenizer(tokenizer_path)
    return TextIds(tokenizer, ""), TextIds(tokenizer, " ")


def encode(text: str, first: TextIds, later: TextIds) -> bytes:
    """Ids of a text, which is split before single spaces; no token spans such a place."""
    pieces = _LONE_SPACE.split(text) if _TWO_SPACES.search(text) else text.split(" ")
    return first[pieces[0]] + b"".join(map(later.__getitem__, pieces[1:]))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Encode every row of ``docs`` with a byte-level tokenizer and cut it into pieces.

    ``end_id`` follows each document's ids. Only documents longer than ``capacity`` are cut; their first
    piece takes the remainder. Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``,
    ``ids`` (little-endian, 4 bytes each). Null and empty texts give one piece that holds ``end_id`` alone.
    Repeated rows are each cut; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, later = _text_ids(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text or "", first, later) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part if keep_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    cut = ids_and_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return cut if keep_ids else cut.drop("ids")


def _reachable(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each room the largest sum of the given lengths that fits into it."""
    sums, mask = 1, (1 << (capacity + 1)) - 1
    for length in lengths.tolist():
        step = length
        while step <= capacity:
            sums |= (sums << step) & mask
            step *= 2
    has = np.array([sums >> k & 1 for k in range(capacity + 1)], dtype=bool)
    return np.maximum.accumulate(np.where(has, np.arange(capacity + 1), 0))


def complete(room: int, counts: np.ndarray, fits: np.ndarray, nodes: int = 2000) -> list[int]:
    """The lengths that fill ``room`` with least waste, longest first.

    The first leaf is the best-fit filling (always the longest piece that fits). It stays the answer unless
    a branch wastes less. ``nodes`` bounds the search; after that many steps the best filling so far stands.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    best, waste, steps = [], room, 0
    stack: list[tuple[int, int, list[int]]] = [(room, room, [])]
    while stack and waste > room - int(fits[room]) and steps < nodes:
        steps += 1
        left, most, taken = stack.pop()
        if left < waste:
            best, waste = taken, left
        fitting = lengths[: np.searchsorted(lengths, min(left, most), side="right")]
        for length in fitting[-16:].tolist() if steps > nodes // 2 else fitting.tolist():
            rest = left - length
            if rest - int(fits[rest]) < waste and taken.count(length) < counts[length]:
                stack.append((rest, length, [*taken, length]))
    return best


def _completed(counts: np.ndarray, capacity: int) -> Plan:
    """Fill one sequence after the other with least waste, each filling as often as the counts allow."""
    left, plan, known = counts.copy(), [], np.inf
    fits = np.zeros(capacity + 1, dtype=np.int64)
    while len(lengths := np.flatnonzero(left)):
        if len(lengths) < 0.95 * known:  # sums of lengths since used up only make the bound too hopeful
            fits, known = _reachable(lengths, capacity), len(lengths)
        longest = int(lengths[-1])
        left[longest] -= 1
        filling = Counter([longest, *complete(capacity - longest, left, fits)])
        left[longest] += 1
        uses = min(int(left[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            left[length] -= n * uses
        plan.append((filling, uses))
    return plan


def _best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room."""
    rooms: dict[int, Plan] = {capacity: [({}, int(counts.sum()))]}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        for room in sorted(r for r in rooms if r >= length):
            alike, most = rooms.pop(room), room // length
            while alike and n:
                filling, uses = alike.pop()
                each = min(most, n)
                taken = min(uses, n // each)
                rooms.setdefault(room - each * length, []).append((filling | {length: each}, taken))
                n -= each * taken
                if uses > taken:
                    alike.append((filling, uses - taken))
            if alike:
                rooms[room] = alike
            if not n:
                break
    return [(filling, uses) for alike in rooms.values() for filling, uses in alike if filling]


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half the capacity never share, and short ones fill at most the room beside them."""
    sizes = np.arange(capacity + 1)
    long = 2 * sizes > capacity
    bound = -(-int(counts @ sizes) // capacity)
    for least in range(capacity // 2 + 1):
        beside = long & (sizes <= capacity - least)
        short = ~long & (sizes >= least)
        more = int(counts[short] @ sizes[short]) - int(counts[beside] @ (capacity - sizes[beside]))
        bound = max(bound, int(counts[long].sum()) + max(0, -(-more // capacity)))
    return bound


def _fillings(left: np.ndarray, capacity: int, fits: list[int], allowed: int) -> Iterator[tuple[dict[int, int], int] | None]:
    """Every filling around the longest piece left that has room for no other piece and wastes at most ``allowed``.

    Each comes with the number of sequences to use it for: all that the counts allow, then half as many, down to one.
    Steps in between give None.
    """
    lengths = np.flatnonzero(left).tolist()
    have = dict(zip(lengths, left[lengths].tolist(), strict=True))
    stack = [(capacity - lengths[-1], len(lengths) - 1, {lengths[-1]: 1})]
    while stack:
        yield None
        room, k, taken = stack.pop()
        if room - fits[room] > allowed:
            continue
        fitting = bisect_right(lengths, room)
        k = min(k, fitting - 1)
        while k >= 0 and taken.get(lengths[k], 0) == have[lengths[k]]:
            k -= 1
        if k >= 0:
            length = lengths[k]
            stack += [(room, k - 1, taken), (room - length, k, taken | {length: taken.get(length, 0) + 1})]
        elif room <= allowed and all(taken.get(length, 0) == have[length] for length in lengths[:fitting]):
            uses = min(have[length] // n for length, n in taken.items())
            while uses:
                yield taken, uses
                uses //= 2


def _searched(counts: np.ndarray, capacity: int, plan: Plan, bound: int, steps: int) -> Plan:
    """A plan with fewer sequences than ``plan``, if the search finds one."""
    best, total = sum(uses for _, uses in plan), int(counts @ np.arange(capacity + 1))
    fits = _reachable(np.flatnonzero(counts), capacity).tolist()
    left, path, used, wasted, seen = counts.copy(), [], 0, 0, {}

    def branches() -> Iterator[tuple[dict[int, int], int] | None]:
        return _fillings(left, capacity, fits, (best - 1) * capacity - total - wasted)

    def apply(filling: dict[int, int], uses: int) -> int:
        for length, n in filling.items():
            left[length] -= n * uses
        return uses * (capacity - sum(length * n for length, n in filling.items()))

    open_branches = [branches()] if best > bound else []
    while open_branches and steps:
        steps -= 1
        branch = next(open_branches[-1], "none left")
        if branch == "none left":
            open_branches.pop()
            if path:
                filling, uses = path.pop()
                wasted, used = wasted + apply(filling, -uses), used - uses
        elif branch is not None:
            filling, uses = branch
            wasted, used = wasted + apply(filling, uses), used + uses
            state = left.tobytes() if wasted <= (best - 1) * capacity - total else None
            if state and used < seen.get(hash(state), best):
                seen[hash(state)] = used
                if left.any():
                    path.append(branch)
                    open_branches.append(branches())
                    continue
                plan, best = [*path, branch], used
                if best == bound:
                    break
            wasted, used = wasted + apply(filling, -uses), used - uses
    return plan


def plan_sequences(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where pieces go, given how many there are of each length.

    Returns slots ``(length, first rank, uses, first sequence, offset)`` and the number of sequences. A piece whose
    rank among those of its length is ``first rank + k`` goes to sequence ``first sequence + k``, for k below ``uses``.
    """
    first = min(_best_fit(counts, capacity), _completed(counts, capacity), key=lambda plan: sum(uses for _, uses in plan))
    used, slots, sequences = np.zeros_like(counts), [], 0
    for filling, uses in _searched(counts, capacity, first, least_sequences(counts, capacity), steps):
        offset = 0
        for length, n in filling.items():
            for _ in range(n):
                slots.append((length, int(used[length]), uses, sequences, offset))
                used[length] += uses
                offset += length
        sequences += uses
    return slots, sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length`` (1 to ``capacity``).

    Sequences hold at most ``capacity`` and have no gaps. Rows that are alike are packed one by one; an
    empty table stays empty. Other columns are carried along.
    """
    pieces = cut_lineage(pieces)
    rows = pieces.count()
    parts = 1 + rows // ROWS_PER_RANKING
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(begins, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_begin") + F.col("_rank")).select(*pieces.columns, "_rank")

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    slots = np.array(sorted(plan_sequences(counts, capacity)[0]), dtype=np.int64).reshape(-1, 5)
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    names = [*pieces.columns, "sequence_id", "offset"]
    shift = 1 << 44  # a length and a rank as one number

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = slots[:, 0] * shift + slots[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(firsts, batch.column("length").to_numpy() * shift + rank, side="right") - 1
            columns = [batch.column(c) for c in pieces_columns]
            sequence = slots[at, 3] + rank - slots[at, 1]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(slots[at, 4])], names=names)

    pieces_columns = pieces.columns
    return ranked.mapInArrow(place, schema)
