"""Token ids of many texts with a saved tokenizer, encoding each distinct word once."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Distinct words remembered by a worker, and how many of the earliest (mostly
# frequent ones) it keeps when there are more.
WORD_CACHE = 900_000
KEPT_WORDS = 200_000

_CUT = "\x1f"
_WIDE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"

# Marks that may follow the letters of a word; with an apostrophe a tokenizer may keep letters together.
_MARKS = ".,;:!?#$%&*()[]{}<>/=+-~^|@\""
_LETTERS_AND_MARKS = re.compile(rf" ?[^\W\d_]+[{re.escape(_MARKS)}]+")


def tokenizer_json(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for use in tasks; executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _Numbers(dict):
    """Words numbered in order of first sight."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """``tokenizers`` ids of whole texts, each distinct word encoded once per worker.

    Tokenizers that cut a text at white space before merging give a text the
    ids of its words, each with the space before it, one after the other. The
    constructor checks this on a probe; a tokenizer without the property, and
    any text with two white space characters in a row, is encoded whole.
    Strings of special tokens inside a text count as the library's default.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.mark = special[0] if special else None
        self.mark_id = self.tokenizer.token_to_id(self.mark) if special else None
        self.numbers, self.known, self.used = _Numbers(), 0, 0
        self.ids = np.empty(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int64)
        self._find_letter_rule()
        probe = "One's 12 words,\nthen (two) more: Été.\nEnd"
        self.by_word = self.whole([probe])[0] == [i for w in self.words(probe) for i in self.whole([w])[0]]

    def _find_letter_rule(self) -> None:
        """How a space and ASCII letters reach the merging model, when they do so as one piece."""
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        sample = " ThequickbrownfoxjumpsoverthelazydoG"
        changed = normal.normalize_str(sample) if normal else sample
        pieces = cut.pre_tokenize_str(changed) if cut else []
        word = changed[1:]
        self.letters = len(pieces) == 1 and pieces[0][0].endswith(word) and word in (sample[1:], sample[1:].lower())
        self.lower = word != sample[1:]
        self.prefix = pieces[0][0][:-len(word)] if self.letters else ""
        # Marks after letters are encoded on their own if the tokenizer cuts before each of them.
        cuts = all(len(cut.pre_tokenize_str(f" Thé{mark}{mark}")) == 2 for mark in _MARKS) if cut else False
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.apart = cuts and not any(_LETTERS_AND_MARKS.fullmatch(t.content) for t in added)

    def _forget(self) -> None:
        """Keep only the words met first."""
        self.numbers = _Numbers((w, n) for n, w in enumerate(islice(self.numbers, KEPT_WORDS)))
        self.known = len(self.numbers)
        self.used = int((self.starts + self.sizes)[:self.known].max(initial=0))

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut before each space and around each line break."""
        return text.replace(" ", _CUT + " ").replace("\n", f"{_CUT}\n{_CUT}").split(_CUT)

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Ids straight from the library."""
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _group_ids(self, group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has, from one library call if possible."""
        if all(w[:1] == " " for w in group):
            # Words with their space make up a text; a token belongs to the word its first character is in.
            found = self.tokenizer.encode("".join(group), add_special_tokens=False)
            begin = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
            return np.array(found.ids, np.uint32), np.diff(np.searchsorted(begin, ends), prepend=0)
        if self.mark is None or any(self.mark in w for w in group):
            each = self.whole(group)
            return np.array([i for ids in each for i in ids], np.uint32), np.fromiter(map(len, each), np.int64, len(each))
        flat = np.array(self.whole([self.mark.join(group)])[0], np.uint32)
        marks = np.flatnonzero(flat == self.mark_id)
        return np.delete(flat, marks), np.diff(np.concatenate([[-1], marks, [len(flat)]])) - 1

    def _merged(self, group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_group_ids``, for words of a space and ASCII letters, straight from the merging model."""
        merge = self.tokenizer.model.tokenize
        each = [[t.id for t in merge(self.prefix + (w[1:].lower() if self.lower else w[1:]))] for w in group]
        return np.array([i for ids in each for i in ids], np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _kind(self, word: str) -> int:
        """How a word is encoded: 0 between marks, 1 in a row with others, 2 straight from the merging model."""
        if word[:1] != " ":
            return 0
        return 2 if self.letters and word.isascii() and word[1:].isalpha() else 1

    def _store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of ``words``."""
        chosen = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[chosen] = self.used + np.cumsum(sizes) - sizes
        self.sizes[chosen] = sizes
        self.used += len(ids)

    def _learn(self) -> None:
        """Encode the words numbered since the last call, many per library call.

        Letters followed by marks get the ids of both, so that a word is
        encoded once and not again for every mark that follows it somewhere.
        """
        new = list(islice(self.numbers, self.known, None))
        marked, parts = [], []
        kinds: tuple[list[str], ...] = ([], [], [])
        for word in new:
            letters = word.rstrip(_MARKS) if self.apart else word
            if letters != word and letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):
                marked.append(word)
                parts += letters, word[len(letters):]
            else:
                kinds[self._kind(word)].append(word)
        parts = [self.numbers[part] for part in parts]
        for word in islice(self.numbers, self.known + len(new), None):
            kinds[self._kind(word)].append(word)
        while len(self.numbers) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        for kind, chosen in enumerate(kinds):
            for i in range(0, len(chosen), 512):
                group = chosen[i:i + 512]
                self._store(group, *(self._merged(group) if kind == 2 else self._group_ids(group)))
        ids, sizes = self._ids(np.array(parts, np.int64))
        self._store(marked, ids, sizes.reshape(-1, 2).sum(1))
        self.known = len(self.numbers)

    def _number(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are encoded."""
        if len(self.numbers) > WORD_CACHE:
            self._forget()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > self.known:
            self._learn()
        return numbers

    def _numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of all texts in a row, and how many each text has."""
        # As ``words`` cuts a text; a word that occurs often is looked up once.
        marked = pc.replace_substring(pa.array(texts, pa.large_string()), " ", _CUT + " ")
        cut = pc.split_pattern(pc.replace_substring(marked, "\n", f"{_CUT}\n{_CUT}"), _CUT)
        found = cut.flatten().dictionary_encode()
        return self._number(found.dictionary.to_numpy(zero_copy_only=False))[found.indices.to_numpy()], pc.list_value_length(cut).to_numpy().astype(np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has."""
        return self._ids(self._number(words))

    def _ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(self.starts[numbers] - (ends - sizes), sizes)], sizes

    def _plain(self, texts: list[str]) -> np.ndarray:
        """Which texts have the ids of their words."""
        odd = pc.match_substring_regex(pa.array(texts, pa.large_string()), f"{_CUT}|{_WIDE_SPACE}")
        return ~odd.to_numpy(zero_copy_only=False) & self.by_word

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        plain = self._plain(texts)
        counts = np.zeros(len(texts), np.int64)
        numbers, words = self._numbered([t for t, p in zip(texts, plain) if p])
        sums = np.concatenate([[0], np.cumsum(self.sizes[numbers])])
        ends = np.cumsum(words)
        counts[plain] = sums[ends] - sums[ends - words]
        counts[~plain] = [len(i) for i in self.whole([t for t, p in zip(texts, plain) if not p])]
        return counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of tokens of each text."""
        plain = self._plain(texts)
        if not plain.all():
            each = [self.encode([t]) if p else (np.array(self.whole([t])[0], np.uint32), None) for t, p in zip(texts, plain)]
            flat = np.concatenate([ids for ids, _ in each])
            return flat, np.fromiter((len(ids) for ids, _ in each), np.int64, len(each))
        numbers, words = self._numbered(texts)
        ids, sizes = self._ids(numbers)
        sums = np.concatenate([[0], np.cumsum(sizes)])
        last = np.cumsum(words)
        return ids, sums[last] - sums[last - words]


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks with its words."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
