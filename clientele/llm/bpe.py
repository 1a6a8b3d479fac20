"""Byte-pair encoding and decoding as a bounded-lookahead transducer.

A merge can only depend on text a bounded distance to its right, and the merge list tells how far
(``lookahead``). Text is therefore read in pieces of fixed size, and a token is emitted as soon as no
later character can change it, so memory stays constant however long a text or a single word is.

Words recur, so each distinct word is merged once per worker, together with all other new words of the
piece (one array operation per merge step), and then looked up in a table of bounded size.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

NONE = np.iinfo(np.int64).max
SPACE, LETTER, DIGIT, OTHER, SPECIAL = range(5)
# Special tokens stand in the text as lone surrogates, which valid text never holds.
FIRST_SPECIAL = 0xD800
# Up to here (Latin script) every letter is composed and has a one-character lower case but for U+0130.
LATIN_END = 0x300
PIECE_CHARS = 1 << 18
LONG_WORD = 512
DECODE_IDS = 1 << 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def spread(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys so that their high bits are evenly spread."""
    keys = (keys ^ (keys >> np.uint64(32))) * MULTIPLIER
    return keys ^ (keys >> np.uint64(29))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordTable:
    """Maps word hashes to their token ids; at most ``2 ** bits`` slots, emptied when well filled."""

    def __init__(self, bits: int = 22):
        self.bits = bits
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.starts, self.sizes, self.pool = (np.zeros(0, kind) for kind in (np.int64, np.int32, np.int32))
        self.n_rows = self.n_ids = 0

    @property
    def full(self) -> bool:
        return self.n_rows > 0.6 * len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is missing."""
        slots = self._slots(keys)
        found = self.rows[slots]
        left = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while left.size:
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
            found[left] = self.rows[slots[left]]
            left = left[(found[left] >= 0) & (self.keys[slots[left]] != keys[left])]
        return found

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add distinct missing keys with their ids, which lie one after the other in ``ids``."""
        n, m = self.n_rows + len(keys), self.n_ids + len(ids)
        if n > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x[:self.n_rows], np.zeros(2 * n - self.n_rows, x.dtype)]) for x in (self.starts, self.sizes))
        if m > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.n_ids], np.zeros(2 * m - self.n_ids, np.int32)])
        self.starts[self.n_rows:n] = self.n_ids + np.cumsum(sizes) - sizes
        self.sizes[self.n_rows:n] = sizes
        self.pool[self.n_ids:m] = ids
        slots, left = self._slots(keys), np.arange(len(keys))
        while left.size:
            at = slots[left]
            free = self.rows[at] < 0
            self.rows[at[free]] = self.n_rows + left[free]
            placed = self.rows[at] == self.n_rows + left
            self.keys[at[placed]] = keys[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
        self.n_rows, self.n_ids = n, m


class BpeTransducer:
    """Encoder and decoder for one tokenizer file.

    Supports byte-level BPE files that either split text into words and drop white space
    (lower-casing it) or keep each space with the word after it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["byte_fallback"]:
            raise ValueError(f"{path}: only byte-level BPE files are supported")
        self.drops_space = splitter["type"] == "Sequence"
        self.byte_decoder = (spec["decoder"] or {}).get("type") == "ByteLevel"
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.suffix = model["end_of_word_suffix"] or ""
        vocab: dict[str, int] = model["vocab"]
        self.specials = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.specials).items()}
        self.merges = [tuple(x) for x in model["merges"]]
        alphabet = byte_alphabet()
        self.byte_of = {c: b for b, c in enumerate(alphabet)}
        self.first_ids = np.array([vocab[c] for c in alphabet])
        self.last_ids = np.array([vocab[c + self.suffix] for c in alphabet])
        self.width = max(self.tokens) + 1
        self.token_bytes = np.zeros(self.width, np.int64)
        for token, i in vocab.items():
            self.token_bytes[i] = len(token.removesuffix(self.suffix)) if self.suffix else len(token)
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in self.merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_ranks = np.append(pairs[order], NONE), np.append(order, NONE)
        self.merged = np.array([vocab[a + b] for a, b in self.merges])
        self.table = WordTable()
        self.classes = np.full(0x110000, 255, np.uint8)
        self.classes[FIRST_SPECIAL:FIRST_SPECIAL + len(self.specials)] = SPECIAL
        self.lower = np.arange(0x110000, dtype=np.uint32)
        if self.drops_space:
            self.lower[:LATIN_END] = [ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(LATIN_END)]
        self.powers = self.inverses = np.ones(1, np.uint64)

    @cached_property
    def lookahead(self) -> int:
        """Bytes after a token that can still change it, from the merge list alone.

        What lies beyond a piece's end changes a merge there; that changes a later merge overlapping it
        on the left, and so on. Ranks rise along such a chain, so one pass in rank order finds the
        longest chain whose strings agree where they overlap.
        """
        begun: dict[str, int] = {}
        whole: dict[str, int] = {}
        longest = 1
        for a, b in self.merges:
            text = (a + b).removesuffix(self.suffix) if self.suffix else a + b
            reach = len(text)
            for at in range(1, len(text)):
                rest = text[at:]
                reach = max(reach, at + max([begun.get(rest, 0), *(whole.get(rest[:k], 0) for k in range(1, len(rest)))]))
            whole[text] = max(whole.get(text, 0), reach)
            for k in range(1, len(text) + 1):
                begun[text[:k]] = max(begun.get(text[:k], 0), reach)
            longest = max(longest, reach)
        return longest

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NONE)

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words at once: in each step every word applies its first applicable merge."""
        done_ids, done_words, final = [], [], np.zeros(len(sizes), np.int64)
        words = np.arange(len(sizes))
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), NONE)
        ranks[np.cumsum(sizes) - 1] = NONE
        while words.size:
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, starts)
            over = best == NONE
            if over.any():
                gone = np.repeat(over, sizes)
                done_ids.append(ids[gone])
                done_words.append(words[over])
                final[words[over]] = sizes[over]
                ids, ranks, words, sizes, best = ids[~gone], ranks[~gone], words[~over], sizes[~over], best[~over]
                if not words.size:
                    break
            hit = np.flatnonzero(ranks == np.repeat(best, sizes))
            # Of overlapping places (as in "aaaa") every other one counts, from the left.
            fresh = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            ids[hit] = self.merged[ranks[hit]]
            ends = np.cumsum(sizes)
            sizes = sizes - np.bincount(np.searchsorted(ends, hit, side="right"), minlength=len(sizes))
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))
            ids, ranks = ids[keep], ranks[keep]
            last = np.zeros(len(ids), bool)
            last[np.cumsum(sizes) - 1] = True
            changed = np.concatenate([hit, hit[hit > 0] - 1])
            ranks[changed] = np.where(last[changed], NONE, self._ranks(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)]))
        order = np.concatenate(done_words)
        flat = np.concatenate(done_ids)
        ends = np.cumsum(final[order])
        begins = np.zeros(len(final), np.int64)
        begins[order] = ends - final[order]
        return flat[ragged(begins, final)], final

    def stream_word(self, ids: np.ndarray, window: int | None = None) -> Iterator[np.ndarray]:
        """Tokens of one long word, given as byte ids, emitted once they are stable."""
        window = max(window or 8 * LONG_WORD, 2 * self.lookahead)
        at = 0
        while at < len(ids):
            found, _ = self._merge(ids[at:at + window].copy(), np.array([min(window, len(ids) - at)]))
            if at + window < len(ids):
                ends = np.cumsum(self.token_bytes[found])
                found = found[ends <= window - self.lookahead]
            yield found
            at += int(self.token_bytes[found].sum())

    def _new_words(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words whose characters lie one after the other."""
        data = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        per_char = 1 + (chars >= 0x80) + (chars >= 0x800).astype(np.int64) + (chars >= 0x10000)
        n_bytes = np.add.reduceat(per_char, np.cumsum(sizes) - sizes)
        ids, ends = self.first_ids[data], np.cumsum(n_bytes)
        ids[ends - 1] = self.last_ids[data[ends - 1]]
        long = n_bytes > LONG_WORD
        if not long.any():
            return self._merge(ids, n_bytes)
        counts, parts = np.zeros(len(sizes), np.int64), {}
        for w in np.flatnonzero(long):
            parts[w] = np.concatenate(list(self.stream_word(ids[ends[w] - n_bytes[w]:ends[w]])))
            counts[w] = len(parts[w])
        short = ~long
        if short.any():
            found, counts[short] = self._merge(ids[np.repeat(short, n_bytes)], n_bytes[short])
        out = np.zeros(counts.sum(), np.int64)
        if short.any():
            out[np.repeat(short, counts)] = found
        begins = np.cumsum(counts) - counts
        for w, part in parts.items():
            out[begins[w]:begins[w] + len(part)] = part
        return out, counts

    def _classify(self, chars: np.ndarray) -> np.ndarray:
        kinds = self.classes[chars]
        if (kinds == 255).any():
            for c in np.unique(chars[kinds == 255]):
                self.classes[c] = next(k for k, p in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (OTHER, r"(?s).")) if regex.match(p, chr(c)))
            kinds = self.classes[chars]
        return kinds

    def _split(self, chars: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the words and spaces of ``chars``, and their kinds; texts start at ``begins``."""
        kinds = self._classify(chars)
        edge = np.zeros(len(chars) + 1, bool)
        edge[begins] = edge[-1] = True
        special = np.flatnonzero(kinds == SPECIAL)
        edge[special] = edge[special + 1] = True
        cut = edge[:-1].copy()
        cut[1:] |= kinds[1:] != kinds[:-1]
        if self.drops_space:
            cut |= kinds == DIGIT
        else:
            # The last space before a word belongs to the word if it is a plain one, else it stands alone.
            last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1])
            cut[last] = True
            cut[last[chars[last] == 0x20] + 1] = False
        # 's 't 'm 'd 're 've 'll after an apostrophe that starts a word of its own
        mark = np.flatnonzero((chars == 0x27) & cut)
        mark = mark[mark + 1 < len(chars)]
        mark = mark[(kinds[mark + 1] == LETTER) & ~edge[mark + 1]]
        if mark.size:
            one = chars[mark + 1]
            after = np.minimum(mark + 2, len(chars) - 1)
            two = np.where((mark + 2 < len(chars)) & ~edge[np.minimum(mark + 2, len(chars))], chars[after], 0)
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ~short & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
            cut[mark[short | long] + 1] = False
            for ends in (mark[short] + 2, mark[long] + 3):
                cut[ends[ends < len(chars)]] = True
        starts = np.flatnonzero(cut)
        return starts, kinds[starts]

    def _piece(self, chars: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of joined texts, and the number of ids before each text."""
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(begins), np.int64)
        starts, kinds = self._split(chars, begins[begins < len(chars)])
        if len(chars) > len(self.powers):
            n = max(len(chars), PIECE_CHARS)
            base = 0xD6E8FEB86659FD93
            self.powers = np.cumprod(np.full(n, base, np.uint64))
            self.inverses = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))
        sizes = np.diff(starts, append=len(chars))
        keys = np.add.reduceat((chars + np.uint64(1)) * self.powers[:len(chars)], starts)
        keys = spread(keys * self.inverses[starts])
        if self.drops_space:
            kept = kinds != SPACE
            starts, sizes, keys = starts[kept], sizes[kept], keys[kept]
        rows = self.table.find(keys)
        if (rows < 0).any():
            if self.table.full:
                self.table.clear()
                rows[:] = -1
            missing = np.flatnonzero(rows < 0)
            new, first = np.unique(keys[missing], return_index=True)
            first = missing[first]
            special = chars[starts[first]] - FIRST_SPECIAL < len(self.specials)
            for k, f in zip(new[special], first[special]):
                self.table.add(np.array([k]), np.array([[*self.specials.values()][chars[starts[f]] - FIRST_SPECIAL]]), np.array([1]))
            new, first = new[~special], first[~special]
            if len(new):
                self.table.add(new, *self._new_words(chars[ragged(starts[first], sizes[first])], sizes[first]))
            rows[missing] = self.table.find(keys[missing])
        counts = self.table.sizes[rows].astype(np.int64)
        before = np.append(0, np.cumsum(counts))
        return self.table.pool[ragged(self.table.starts[rows], counts)], before[np.searchsorted(starts, begins)]

    def _prepare(self, text: str | None) -> str:
        """Mark special tokens; normalise text that is more than plain Latin script."""
        if not text:
            return ""
        if "<|" in text:
            for k, token in enumerate(self.specials):
                text = text.replace(token, chr(FIRST_SPECIAL + k))
        if self.normalizer and not text.isascii() and NOT_LATIN.search(text):
            text = "".join(x if x and ord(x[0]) - FIRST_SPECIAL in range(len(self.specials)) else self.normalizer.normalize_str(x)
                           for x in re_specials(len(self.specials)).split(text))
        return text

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids start (and the last end)."""
        out: list[np.ndarray] = []
        offsets, total = [np.zeros(1, np.int64)], 0
        for group in self._pieces(texts):
            joined = "".join(x for x, _ in group)
            lengths = np.array([len(x) for x, _ in group])
            chars = self.lower[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
            ids, before = self._piece(chars, np.cumsum(lengths) - lengths)
            ends = total + np.append(before[1:], len(ids))
            offsets.append(ends[[last for _, last in group]])
            total += len(ids)
            out.append(ids)
        return np.concatenate([np.zeros(0, np.int32), *out]), np.concatenate(offsets)

    def _pieces(self, texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
        """Texts, and pieces of long ones, in groups of bounded size; True marks the end of a text.

        Long texts are cut before white space, which no word or token crosses.
        """
        group, size = [], 0
        for text in map(self._prepare, texts):
            while len(text) > PIECE_CHARS:
                cut = BEFORE_SPACE.search(text, PIECE_CHARS - 1)
                if not cut:
                    break
                if group:
                    yield group
                yield [(text[:cut.end()], False)]
                group, size, text = [], 0, text[cut.end():]
            if group and size + len(text) > PIECE_CHARS:
                yield group
                group, size = [], 0
            group.append((text, True))
            size += len(text)
        if group:
            yield group

    def decoder(self) -> IncrementalDecoder:
        return IncrementalDecoder(self)

    @cached_property
    def byte_strings(self) -> list[bytes]:
        """The bytes that each id stands for; "" for unused ids."""
        if self.byte_decoder:
            return [bytes(self.byte_of[c] for c in self.tokens.get(i, "")) for i in range(self.width)]
        return [self.tokens.get(i, "").encode() for i in range(self.width)]

    def decode(self, ids: Sequence[int]) -> str:
        decoder = self.decoder()
        return "".join(decoder.push(ids[at:at + DECODE_IDS]) for at in range(0, len(ids), DECODE_IDS)) + decoder.finish()


class IncrementalDecoder:
    """Turns token ids into text as they arrive; its only state is an unfinished character.

    Files without a decoder show their tokens separated by spaces, as the tokenizers library does.
    """

    def __init__(self, transducer: BpeTransducer):
        self.strings = transducer.byte_strings
        self.gap = b"" if transducer.byte_decoder else b" "
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def push(self, ids: Sequence[int]) -> str:
        data = self.gap.join([self.strings[i] for i in ids])
        if self.begun and len(ids):
            data = self.gap + data
        self.begun |= len(ids) > 0
        return self.state.decode(data)

    def finish(self) -> str:
        return self.state.decode(b"", True)


# Characters outside plain Latin script and common punctuation, or with a longer lower case.
NOT_LATIN = regex.compile(r"[^\x00-įı-˿‐-‧‰-⁞€\uD800-\uDFFF]")
BEFORE_SPACE = regex.compile(r"\S(?=\s)")


@lru_cache
def re_specials(n: int) -> regex.Pattern:
    return regex.compile(f"([{chr(FIRST_SPECIAL)}-{chr(FIRST_SPECIAL + n - 1)}])")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> BpeTransducer:
    """The transducer for a tokenizer file, kept by each Python worker."""
    return BpeTransducer(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
