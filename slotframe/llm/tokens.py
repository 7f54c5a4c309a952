"""Token ids of whole texts with a public tokenizer, encoding each distinct word once."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable
from types import ModuleType

# A space or line break before one of these characters always starts a new word for
# byte-level and word-end BPE alike, so a text may be cut there without changing its ids.
_SAFE = "!-~À-ÿ"
_CUT = re.compile(f"(?=[ \\n][{_SAFE}])")
_UNSAFE = re.compile(f"[ \\n](?![{_SAFE}])")
_PLAIN = re.compile(f"[ \\n]?[{_SAFE}]+")
# How the two kinds of tokenizer split a plain word before merging, for Latin-1 characters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SHORT_FORMS = "'s|'t|'re|'ve|'m|'ll|'d"
_BYTE_LEVEL = re.compile(f"{_SHORT_FORMS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^ \\n{_LETTERS}0-9]+|\\n")
_WORD_END = re.compile(f"{_SHORT_FORMS}|[{_LETTERS}]+|[0-9]|[^ \\n{_LETTERS}0-9]+")
_KEPT = "_slotframe_task_encoders"
MAX_WORDS = 900_000
MAX_PIECES = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, int]:
    """The visible character that byte-level BPE uses for each byte it cannot show as is."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _Known(dict):
    """A table that works out missing entries."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, key: str) -> bytes:
        self[key] = found = self.find(key)
        return found


class TextEncoder:
    """Encodes texts as a tokenizer definition says, without special tokens.

    Ids of words seen before come from tables of bounded size. Plain words go straight to the
    tokenizer's merge model; any other word takes its whole path. The definition is passed as
    text, so tasks need no file.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        self.lower = parts["model"].get("end_of_word_suffix") == "</w>"
        byte_level = (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        self.split = _WORD_END if self.lower else _BYTE_LEVEL if byte_level else None
        self.characters = _byte_characters()
        self.words = _Known(self._word)
        self.pieces = _Known(self._piece)

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # of these bytes, only the space is not shown as is
            shown = piece.replace(" ", "Ġ")
        else:
            shown = piece.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _word(self, key: str) -> bytes:
        """Ids of a key of ``words``: a word after a space, a line break and a word, or, after
        a null character, any piece of text as it stands."""
        if key == "\0":
            return b""
        word = key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key
        ascii_word = word.isascii() and word[0] in " \n" and " " not in word[1:]
        plain = word[1:].isprintable() if ascii_word else _PLAIN.fullmatch(word)
        if self.split is None or not plain or len(word) < 2:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if self.lower:
            word = word.lower().lstrip(" \n")
        elif word[0] == "\n":
            return self.pieces["\n"] + b"".join([self.pieces[p] for p in self.split.findall(word[1:])])
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self.pieces[word]
        if word[-1] in ".,;:!?" and word[1:-1].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self.pieces[word[:-1]] + self.pieces[word[-1]]
        return b"".join([self.pieces[p] for p in self.split.findall(word)])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        known = self.words
        if _UNSAFE.search(text):
            return b"".join([known["\0" + part] for part in _CUT.split(text) if part])
        return b"".join(map(known.__getitem__, ("\0" + text.replace("\n", " \n")).split(" ")))


def task_encoder(definition: str) -> TextEncoder:
    """The encoder for a definition, kept with its tables for later tasks of the same worker.

    Spark reuses its Python workers, but sends functions anew with every task; only what hangs on
    an imported module outlives a task. Steps that need memory of their own call ``drop_encoder``.
    """
    kept = sys.modules.setdefault(_KEPT, ModuleType(_KEPT))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, TextEncoder(definition)
    return kept.encoder


def drop_encoder() -> None:
    """Free the tables that earlier encoding tasks left in this worker."""
    sys.modules.pop(_KEPT, None)
