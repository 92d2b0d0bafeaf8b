"""Token ids of whole texts through the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space beside other white space: such a text can't be cut at its spaces.
_LOOSE = re.compile(r" \s|\s ")

#: White space other than space and newline.
_RARE_SPACES = "\t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

#: A newline right after a word.
_LINE_END = re.compile(r"\n(?<!\s\n)")

#: Marks that often end a word.  A run of them is one piece for the tokenizer.
_MARKS = ".,;:!?)]}\"*%&$#|"

#: Where a token would cross the end of a word, or of its letters.
_CROSSING = re.compile(rf"\S |(?:[^\W\d_]|\ufffd)[{re.escape(_MARKS)}]")

#: Characters of text that are encoded together, and new words merged in one call.
BLOCK_CHARS, MERGED = 1 << 22, 100


def _is_loose(text: str) -> bool:
    if any(c in text for c in _RARE_SPACES):
        return _LOOSE.search(text) is not None
    return "  " in text or " \n" in text or "\n " in text


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it has one, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class WordTokenizer:
    """Byte-level BPE that remembers the ids of the words it has met.

    Such a tokenizer starts a new piece at every single space and at a newline
    after a word, so a text's ids are those of its words, each with the white
    space before it.  Texts with wider gaps are encoded in one go.  The names
    of special tokens are ordinary text.  Of more than twice ``remembered``
    words, the most frequent ``remembered`` are kept."""

    def __init__(self, path: str, remembered: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)
        letters = _byte_letters()
        self.letters = np.array([ord(c) for c in letters], "<u4")
        vocabulary, byte_of = self.merger.get_vocab(), {c: b for b, c in enumerate(letters)}
        shown = [bytes(byte_of.get(c, 0) for c in token).decode(errors="replace") for token in vocabulary]
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for i, token in zip(vocabulary.values(), shown) if token.startswith(" ")]] = True
        self.merges_words = not any(map(_CROSSING.search, shown))
        self.remembered = remembered
        self.numbers: dict[str, int] = {}
        self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, "<u4")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """(key, ids) for each (key, text); a null text has no ids."""
        keys, texts, size = [], [], 0
        for key, text in rows:
            keys.append(key)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield from zip(keys, self.encode_all(texts))
                keys, texts, size = [], [], 0
        yield from zip(keys, self.encode_all(texts))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        loose = [_is_loose(text) for text in texts]
        cut = ["" if whole else _LINE_END.sub(" \n", text) for text, whole in zip(texts, loose)]
        lists = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        words, ends = lists.values.dictionary_encode(), lists.offsets.to_numpy()
        if len(self.numbers) > 2 * self.remembered or len(self.ids) > 32 * self.remembered:
            self._forget()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = numbers < 0
        numbers[new] = self._learn(distinct[new].tolist())
        # No space comes before the first word of a text.
        heads = self._whole([text if whole else text[:len(distinct[i])] for text, whole, i in
                             zip(texts, loose, words.indices.to_numpy()[ends[:-1]].tolist())])
        numbers = numbers[np.delete(words.indices.to_numpy(), ends[:-1])]
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        ids = self._ids(numbers).tobytes()
        cuts = (4 * np.append(0, np.cumsum(self.lengths[numbers]))[ends - np.arange(len(ends))]).tolist()
        return [np.array(head, "<u4").tobytes() + ids[a:b] for head, a, b in zip(heads, cuts, cuts[1:])]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of words, one after the other."""
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - np.cumsum(lengths) + lengths
        return self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def _learn(self, words: list[str]) -> range:
        """Find the ids of new words; returns the words' numbers."""
        # Letters and marks need no splitting pattern, so many such words are merged as one string.
        plain = np.array([self.merges_words and word.rstrip(_MARKS).isalpha() for word in words], bool)
        merged = [f" {word}" for word, p in zip(words, plain.tolist()) if p]
        merged = ["".join(merged[i:i + MERGED]).encode() for i in range(0, len(merged), MERGED)]
        merged = [self.letters[np.frombuffer(m, np.uint8)].tobytes().decode("utf-32-le") for m in merged]
        ids = np.array([i for e in self.merger.encode_batch_fast(merged) for i in e.ids], "<u4")
        others = self._whole([word if word.startswith("\n") else f" {word}" for word, p in zip(words, plain.tolist()) if not p])
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        lengths[~plain] = [len(o) for o in others]
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        starts = np.zeros(len(words), np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate((self.ids, ids, np.array([i for o in others for i in o], "<u4")))
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        numbers = range(len(self.numbers), len(self.numbers) + len(words))
        self.numbers.update(zip(words, numbers))
        return numbers

    def _forget(self) -> None:
        """Keep the most frequent words, of equal ones the newest."""
        kept = np.argsort(self.uses, kind="stable")[::-1][:self.remembered]
        kept = np.sort(kept[np.cumsum(self.lengths[kept]) <= 16 * self.remembered])
        words = list(self.numbers)
        self.numbers = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.ids, self.lengths, self.uses = self._ids(kept), self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths


@lru_cache(maxsize=1)
def _kept_tokenizer(path: str, written: int, size: int) -> WordTokenizer:
    return WordTokenizer(path)


def task_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file.  A Python worker keeps it, with the
    words it has met, for its next tasks."""
    found = os.stat(path)
    return _kept_tokenizer(path, found.st_mtime_ns, found.st_size)
