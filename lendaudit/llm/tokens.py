"""Token ids of whole texts, encoding each recurring piece of text only once per worker.

A byte-pair tokenizer first splits a text into pieces and then merges bytes
within each piece, so the ids of a text are the ids of its pieces in a row.
``TokenIds`` cuts texts at places where the tokenizer cuts as well, looks the
pieces up in a bounded cache, and sends only unseen ones to the tokenizer.  The
ids equal those of encoding the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np

#: A worker's cache holds about this many pieces; those not met for long are dropped.
CACHED_PIECES = 1 << 18
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20

#: Unseen pieces go to the tokenizer as joined texts of this many pieces.
JOINED_PIECES = 2000

# Blanks other than single spaces and single line ends, which need the tokenizer's own rules.
_UNUSUAL_BLANKS = ["  ", " \n", "\n ", "\n\n", *[c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]]
#: After a letter or digit, one of these is a piece of its own at a word's end.
_ENDINGS = frozenset(".,;:!?")

_loaded: dict[str, TokenIds] = {}


class TokenIds:
    """Encodes texts with the tokenizer of a JSON file; a special string in a text becomes its one id, as the tokenizer has it."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        config = json.loads(content)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # Texts with these strings go to the tokenizer whole, as do all texts if it looks for changed forms of them.
        self.special = [token.content for token in added]
        self.blanks = "unknown" if any(token.normalized for token in added) else _role_of_blanks(config)
        self.marks = _word_marks(self.tokenizer.get_vocab(), self.blanks, config)
        self.endings = dict(zip(_ENDINGS, self._encode_whole(list(_ENDINGS))))
        self.line_end = self._encode_whole(["\n"])[0]
        self.known: dict[str, bytes] = {}  # words after a space, and words with the line end before them
        self.older: dict[str, bytes] = {}  # what was known before; words met again move back to ``known``

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null text."""
        out: list[bytes] = []
        group: list[str] = []
        held = 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= GROUP_CHARS:
                out += self._encode_group(group)
                group, held = [], 0
        return out + self._encode_group(group)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if self.blanks == "unknown":
            return self._encode_whole(texts)
        if len(self.known) > CACHED_PIECES // 2:
            self.known, self.older = {}, self.known
        unusual = [any(part in t for part in (*_UNUSUAL_BLANKS, *self.special)) for t in texts]
        usual = [t for t, other in zip(texts, unusual) if not other]
        done = iter(self._encode_words(usual))
        rest = iter(self._encode_whole([t for t, other in zip(texts, unusual) if other]))
        return [next(rest if other else done) for other in unusual]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        if self.blanks == "dropped":
            pieces = [t.encode().lower().decode().split() for t in texts]  # lowers A to Z only, as the tokenizer would
            extra = 0
        else:  # the first word, too, gets a line end before it, which is cut off again
            pieces = [("\n" + t.replace("\n", " \n")).split(" ") for t in texts]
            extra = len(self.line_end)
        unseen = set().union(*pieces) - self.known.keys()
        again = unseen & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(unseen - again)
        return [b"".join(map(self.known.__getitem__, p))[extra:] for p in pieces]

    def _learn(self, words: set[str]) -> None:
        """Encode unseen words, each as it is after a space or its line end."""
        self.known |= {"": self._encode_whole([" "])[0], "\n": self.line_end}
        ended = [w for w in words if w[-1:] in _ENDINGS and w[-2:-1].lower().isalnum()]
        unseen = list((words.difference(ended) | {w[:-1] for w in ended}) - self.known.keys())
        if self.blanks == "dropped":  # only words of letters are sure to be one piece, with one mark
            others = [w for w in unseen if not w.isalpha()]
            self.known.update(zip(others, self._encode_whole(others)))
            unseen = [w for w in unseen if w.isalpha()]
        for i in range(0, len(unseen), JOINED_PIECES):
            part = unseen[i:i + JOINED_PIECES]
            self.known.update(zip(part, self._encode_joined([w if w[0] == "\n" else " " + w for w in part])))
        self.known.update([(w, self.known[w[:-1]] + self.endings[w[-1]]) for w in ended])

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """The ids of each word with the blank before it, from one text of them all; marked ids tell the words apart."""
        data = self._encode_whole(["".join(words)])[0]
        at = np.flatnonzero(self.marks[np.frombuffer(data, "<u4")])
        if len(at) != len(words):
            return self._encode_whole(words)
        cuts = [*(4 * at).tolist(), len(data)] if self.blanks == "kept" else [0, *(4 * at + 4).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _word_marks(vocabulary: dict[str, int], blanks: str, config: dict) -> np.ndarray:
    """Which ids begin a word with its space or line end, where blanks are kept, or else end a word."""
    marks = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    suffix = config["model"].get("end_of_word_suffix")
    if blanks == "kept":
        marks[[i for token, i in vocabulary.items() if token.startswith(("\u0120", "\u010a"))]] = True  # how byte-level tokens write a space and a line end
    elif suffix:
        marks[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return marks


def _role_of_blanks(config: dict) -> str:
    """What the tokenizer does with blanks: a space is "kept" with the next word, all are "dropped", or "unknown"."""
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not normal:
        return "kept"
    split = (before.get("pretokenizers") or [{}])[0]
    lowers = any(n.get("type") == "Lowercase" for n in normal.get("normalizers", []))
    pattern = (split.get("pattern") or {}).get("Regex", "")
    if split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert") and lowers \
            and pattern.endswith(r"[^\s\p{L}\p{N}]+") and " " not in pattern:
        return "dropped"
    return "unknown"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_of(content: str) -> TokenIds:
    """The worker's tokenizer for this JSON text, loaded once per process."""
    if content not in _loaded:
        _loaded[content] = TokenIds(content)
    return _loaded[content]
