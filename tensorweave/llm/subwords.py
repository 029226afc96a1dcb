"""Byte-pair encoding of whole columns of text with NumPy arrays.

A text is cut into pre-tokens, across whose borders no merge of the vocabulary
can reach. Pre-tokens that were not met before are encoded together: those of
one length form a matrix of symbols, and every round joins the lowest-ranked
pair of each row at once, so all rows of the matrix grow shorter in step. Rows
without a pair left are finished. The results equal those of the public
``tokenizers`` and ``sentencepiece`` libraries for the same vocabulary file.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

two_spaces = re.compile(r"\s\s").search
inner_space = re.compile(r"(?<=\S) (?=\S)").split
NO_PAIR = np.iinfo(np.int32).max
SLOT_BITS = 19
# Rows of symbols up to this long are merged as matrices, longer ones by themselves.
MATRIX_WIDTH = 48
MATRIX_CELLS = 400_000
# Words an encoder remembers; it starts anew beyond that, so its memory stays bounded.
REMEMBERED_WORDS = 600_000
# How the byte-level vocabulary cuts text into pre-tokens (the published pattern).
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PairTable:
    """The pairs of symbols that a vocabulary merges, with their rank and what they become."""

    def __init__(self, left, right, rank, merged, n_symbols: int):
        keys = np.asarray(left, np.uint64) * n_symbols + np.asarray(right, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.n = np.uint32(n_symbols)
        self.keys = keys[order].astype(np.uint32)
        self.rank = np.asarray(rank, np.int32)[order]
        self.merged = np.asarray(merged, np.int32)[order]
        # where each key is found: at its hash, or in the next free places after it
        self.slots = np.full((1 << SLOT_BITS) + len(order), -1, np.int32)
        for i, slot in enumerate(self._slot(self.keys).tolist()):
            while self.slots[slot] >= 0:
                slot += 1
            self.slots[slot] = i
        # symbols that can take part in a pair of lower rank than the one that made them
        made = np.full(n_symbols, NO_PAIR, np.int32)
        np.minimum.at(made, self.merged, self.rank)
        used = np.full(n_symbols, NO_PAIR, np.int32)
        np.minimum.at(used, (self.keys // self.n).astype(np.int64), self.rank)
        np.minimum.at(used, (self.keys % self.n).astype(np.int64), self.rank)
        self.early = used <= made

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key * np.uint32(2_654_435_769) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the table, or -1."""
        key = (left.astype(np.uint32) * self.n + right.astype(np.uint32)).ravel()
        slot = self._slot(key)
        at = self.slots[slot]
        other = np.flatnonzero((at >= 0) & (self.keys[at] != key))
        while len(other):
            slot[other] += 1
            at[other] = now = self.slots[slot[other]]
            other = other[(now >= 0) & (self.keys[now] != key[other])]
        return at.reshape(left.shape)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self.find(left, right)
        return np.where(at >= 0, self.rank[at], NO_PAIR)


def _merge_matrix(symbols: np.ndarray, table: PairTable):
    """Yield (row numbers, finished symbols) until every row of the matrix is finished."""
    rows = np.arange(len(symbols))
    ranks = table.ranks(symbols[:, :-1], symbols[:, 1:]) if symbols.shape[1] > 1 else None
    while len(rows):
        n, width = symbols.shape
        if width == 1:
            yield rows, symbols
            return
        line = np.arange(n)
        at = ranks.argmin(1)
        go = ranks[line, at] != NO_PAIR
        if not go.all():
            yield rows[~go], symbols[~go]
            rows, symbols, ranks, at = rows[go], symbols[go], ranks[go], at[go]
            n, line = len(rows), np.arange(len(rows))
            if not n:
                return
        symbols[line, at] = table.merged[table.find(symbols[line, at], symbols[line, at + 1])]
        keep = np.ones((n, width), bool)
        keep[line, at + 1] = False
        symbols = symbols[keep].reshape(n, width - 1)
        if width == 2:
            ranks = None
            continue
        keep = np.ones((n, width - 1), bool)
        keep[line, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        before = at > 0
        i, j = line[before], at[before]
        ranks[i, j - 1] = table.ranks(symbols[i, j - 1], symbols[i, j])
        after = at < width - 2
        i, j = line[after], at[after]
        ranks[i, j] = table.ranks(symbols[i, j], symbols[i, j + 1])


def _merge_long(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """One long row: join all places of the lowest-ranked pair together.

    Where the new symbol could at once take part in a pair of lower rank, only
    the first place is joined, so the order stays that of one merge at a time.
    """
    while len(symbols) > 1:
        ranks = table.ranks(symbols[:-1], symbols[1:])
        first = int(ranks.argmin())
        if ranks[first] == NO_PAIR:
            break
        new = table.merged[table.find(symbols[first : first + 1], symbols[first + 1 : first + 2])][0]
        at = np.array([first])
        if not table.early[new]:
            at = np.flatnonzero((symbols[:-1] == symbols[first]) & (symbols[1:] == symbols[first + 1]))
            if symbols[first] == symbols[first + 1]:  # overlapping places: every second of a run
                run = np.cumsum(np.diff(at, prepend=-2) != 1)
                start = at[np.searchsorted(run, run)]
                at = at[(at - start) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = new
        symbols = np.delete(symbols, at + 1)
    return symbols


def merge_all(flat: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge many rows of symbols, laid end to end in ``flat``; returns the same layout."""
    starts = np.cumsum(lengths) - lengths
    out, left = flat.copy(), lengths.copy()
    order = np.argsort(lengths, kind="stable")
    widths, first = np.unique(lengths[order], return_index=True)
    for width, rows in zip(widths.tolist(), np.split(order, first[1:]), strict=True):
        if width > MATRIX_WIDTH:
            for r in rows.tolist():
                done = _merge_long(flat[starts[r] : starts[r] + width], table)
                out[starts[r] : starts[r] + len(done)] = done
                left[r] = len(done)
        elif width > 1:
            step = max(1, MATRIX_CELLS // width)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                for done, symbols in _merge_matrix(flat[starts[part][:, None] + np.arange(width)], table):
                    out[starts[part[done]][:, None] + np.arange(symbols.shape[1])] = symbols
                    left[part[done]] = symbols.shape[1]
    return out[ragged_places(starts, left)], left


def ragged_places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts[i] .. starts[i] + lengths[i]``, end to end."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(len(shift))


class ByteVocabulary:
    """A byte-level or word-end vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"]
        vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.lower = spec["normalizer"] is not None
        self.mark = "" if self.lower else " "
        pattern = pre["pretokenizers"][0]["pattern"]["Regex"] if "pretokenizers" in pre else BYTE_LEVEL_PATTERN
        self.find_words = regex.compile(pattern + "| " if self.lower else pattern).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.library = tokenizers.Tokenizer.from_file(path)
        n = max(max(vocab.values()), *(t["id"] for t in spec["added_tokens"])) + 1
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.table = PairTable(
            [vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs], range(len(pairs)), [vocab[a + b] for a, b in pairs], n
        )
        # printable bytes stand for themselves, the others follow from code point 256 on
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in set(plain)]
        chars = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.inner = np.array([vocab[chars[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[chars[b] + self.suffix] for b in range(256)], np.int32)
        self.weight = np.ones(n, np.int64)

    def plain(self, text: str) -> bool:
        """Whether a cut at every space gives the words of a text."""
        return self.lower or (text.strip() == text and not two_spaces(text))

    def words(self, text: str) -> list[str]:
        """The text cut at single spaces, which no merge and no pre-token reaches across.

        Where white space belongs to the tokens, a word stands for itself with
        the space before it, and a leading space marks the one at the start.
        """
        words = text.split(" ") if self.plain(text) else inner_space(text)
        words[0] = self.mark + words[0]
        return words

    def pre_tokens(self, words: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokens of all words, where those of each word start among them, and how many it has.

        One search goes through many words at once, as no pre-token reaches from one to the next.
        """
        if self.lower:  # character by character, so a final sigma has no form of its own
            text = unicodedata.normalize("NFC", " ".join(words)).replace("Σ", "σ").lower()
            found = pa.array(self.find_words(text), pa.large_string())
            ends = np.append(np.flatnonzero(pc.equal(found, " ")), len(found))
            starts = np.append(0, ends[:-1] + 1)
            return found, starts, ends - starts
        first = np.fromiter((w[:1] == " " for w in words), bool, len(words))
        inner = pa.array([w for w in words if w[:1] != " "], pa.large_string())
        found = pa.array(self.find_words(" " + " ".join(inner.to_numpy(False))) if len(inner) else [], pa.large_string())
        alone = [self.find_words(words[i][1:]) for i in np.flatnonzero(first).tolist()]
        # the pre-tokens hold every character, so their lengths tell which of them starts a word
        ends, word_ends = (np.cumsum(pc.utf8_length(a).to_numpy() + more) for a, more in ((found, 0), (inner, 1)))
        bounds = np.concatenate([[0], np.searchsorted(ends, word_ends) + 1])
        counts = np.empty(len(words), np.int64)
        counts[~first], counts[first] = np.diff(bounds), [len(a) for a in alone]
        starts = np.empty(len(words), np.int64)
        starts[~first], starts[first] = bounds[:-1], len(found) + np.cumsum(counts[first]) - counts[first]
        return pa.concat_arrays([found, pa.array([p for a in alone for p in a], pa.large_string())]), starts, counts

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.binary_length(words).to_numpy()
        raw = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_numpy(False)), np.uint8)
        flat = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        flat[ends] = self.last[raw[ends]]
        return flat, lengths

    def whole(self, text: str) -> np.ndarray | None:
        """Ids of a text that holds a special token's string, which the library cuts out first."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        return None


class PieceVocabulary:
    """A byte-pair model with byte fallback in the format of the sentencepiece library."""

    SPACE = "▁"
    mark = ""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        own = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        vocab = {model.id_to_piece(i): i for i in own}
        level = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in own}, reverse=True))}
        left, right, rank, merged = [], [], [], []
        for piece, i in vocab.items():
            for cut in range(1, len(piece)):
                a, b = vocab.get(piece[:cut]), vocab.get(piece[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    rank.append(level[model.get_score(i)])
                    merged.append(i)
        # characters outside the vocabulary become one token for each of their bytes
        self.table = PairTable(left, right, rank, merged, n + 5)
        self.weight = np.ones(n + 5, np.int64)
        self.weight[n:] = np.arange(5)
        self.of_char = np.full(0x110000, n + 4, np.int32)
        self.of_char[:0x10000] = n + 3
        self.of_char[:0x800] = n + 2
        self.of_char[:0x80] = n + 1
        for piece, i in vocab.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = vocab[self.SPACE]
        self.find_words = re.compile(" +[^ ]*").findall

    def plain(self, text: str) -> bool:
        """Whether a cut at every space gives the words of a text."""
        return not (self.SPACE in text or "  " in text or text[0] == " " or text[-1] == " ")

    def words(self, text: str) -> list[str]:
        """Words without the one space that stands before each of them."""
        return [w[1:] for w in self.find_words(" " + text.replace(self.SPACE, " "))]

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.utf8_length(words).to_numpy() + 1
        joined = " " + " ".join(words.to_numpy(False))
        return self.of_char[np.frombuffer(joined.encode("utf-32-le"), np.uint32)], lengths

    def pre_tokens(self, words: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return pa.array(words, pa.large_string()), np.arange(len(words)), np.ones(len(words), np.int64)

    def whole(self, text: str) -> None:
        return None


class _Index(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n


class SubwordEncoder:
    """Encodes batches of texts and remembers the ids of the words it has met."""

    def __init__(self, vocabulary, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = vocabulary, remembered
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def _look_up(self, words: list[str]) -> np.ndarray:
        known = len(self.index)
        if known > self.remembered:
            self._forget()
            known = 0
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > known:
            new = list(self.index)[known:] if known == 0 else _last(self.index, len(self.index) - known)
            flat, lengths = self._encode_words(new)
            ends = np.cumsum(lengths)
            self.starts = np.concatenate([self.starts, ends - lengths + len(self.ids)])
            self.lengths = np.concatenate([self.lengths, lengths])
            totals = np.concatenate([[0], np.cumsum(self.vocabulary.weight[flat])])
            self.counts = np.concatenate([self.counts, totals[ends] - totals[ends - lengths]])
            self.ids = np.concatenate([self.ids, flat])
        return at

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words end to end, each distinct pre-token being merged once."""
        parts, starts, counts = self.vocabulary.pre_tokens(words)
        distinct = parts.dictionary_encode()
        at = distinct.indices.to_numpy()[ragged_places(starts, counts)]
        if not len(at):
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        flat, lengths = merge_all(*self.vocabulary.symbols(distinct.dictionary), self.vocabulary.table)
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[at])])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return flat[ragged_places(starts[at], lengths[at])], np.diff(bounds)

    def _word_numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts end to end, and how many words each text has."""
        plain = [bool(t) and self.vocabulary.plain(t) for t in texts]
        cut = pc.split_pattern(pa.array([t if p else None for t, p in zip(texts, plain, strict=True)], pa.large_string()), " ")
        odd = {i: self.vocabulary.words(t) for i, t in enumerate(texts) if t and not plain[i]}
        counts = pc.fill_null(pc.list_value_length(cut), 0).to_numpy().astype(np.int64)
        simple = np.array(plain, bool)
        distinct = cut.flatten().dictionary_encode()
        # the first words of plain texts and the words of the others follow the distinct ones
        first = [self.vocabulary.mark + t.split(" ", 1)[0] for t, p in zip(texts, plain, strict=True) if p]
        numbers = self._look_up([*distinct.dictionary.to_numpy(False), *first, *(w for ws in odd.values() for w in ws)])
        n = len(distinct.dictionary)
        own = numbers[distinct.indices.to_numpy()]
        own[(np.cumsum(counts) - counts)[simple]] = numbers[n : n + len(first)]
        if not odd:
            return own, counts
        counts[list(odd)] = [len(ws) for ws in odd.values()]
        at = np.empty(counts.sum(), np.int64)
        starts = np.cumsum(counts) - counts
        at[ragged_places(starts[simple], counts[simple])] = own
        at[ragged_places(starts[list(odd)], counts[list(odd)])] = numbers[n + len(first) :]
        return at, counts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has. Null counts as empty."""
        whole = {i: w for i, t in enumerate(texts) if t and (w := self.vocabulary.whole(t)) is not None}
        at, words = self._word_numbers([None if i in whole else t for i, t in enumerate(texts)])
        ids = self.ids[ragged_places(self.starts[at], self.lengths[at])]
        ends = np.concatenate([[0], np.cumsum(self.lengths[at])])
        bounds = ends[np.concatenate([[0], np.cumsum(words)])]
        counts = np.diff(bounds)
        if whole:
            parts = [whole.get(i, ids[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text. Null counts as empty."""
        whole = {i: len(w) for i, t in enumerate(texts) if t and (w := self.vocabulary.whole(t)) is not None}
        at, words = self._word_numbers([None if i in whole else t for i, t in enumerate(texts)])
        totals = np.concatenate([[0], np.cumsum(self.counts[at])])
        counts = np.diff(totals[np.concatenate([[0], np.cumsum(words)])])
        counts[list(whole)] = list(whole.values())
        return counts


def _last(index: dict, n: int) -> list[str]:
    """The last ``n`` keys of a dict, in order."""
    back = reversed(index)
    return [next(back) for _ in range(n)][::-1]


@lru_cache(maxsize=4)
def encoder(path: str) -> SubwordEncoder:
    """The encoder of a vocabulary file, one for each Python process."""
    return SubwordEncoder(PieceVocabulary(path) if path.endswith(".model") else ByteVocabulary(path))
