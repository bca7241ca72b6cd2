"""Token ids of whole texts, exactly as the tokenizers library gives them.

Byte-pair encoding works on each word by itself, so the ids of a word are the same wherever it
stands. ``TextEncoder`` asks the library once for each different word and remembers the answer
in a bounded table; repeated words, most of any corpus, then cost a lookup.
"""

from __future__ import annotations

import json
import os
from array import array

import pyarrow as pa

MEMO_WORDS = 300_000
LONG_WORD = 64
ID_BYTES = 4


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# How the bytes 0 to 255 are spelled in byte-level vocabularies: printable characters stand for
# themselves, the others for the characters from U+0100 on, in order.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(0x100, 0x200)))
SPACE = chr(BYTE_LETTERS[0x20])
# Letters before this one are the same in every Unicode version.
SETTLED = "\u0250"


def _word_rule(spec: dict) -> str | None:
    """How a tokenizer treats a space before a word: ``keep``, ``drop``, or None for unknown.

    ``keep``: a byte-level split rule on unchanged text, which joins the space to the word.
    ``drop``: a split rule that leaves out white space. Either way words are independent.
    """
    pre, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel":
        return "keep" if pre["use_regex"] and not pre["add_prefix_space"] and not normal else None
    first = (pre.get("pretokenizers") or [{}])[0]
    drops = (first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
             and "[^\\s\\p{L}\\p{N}]+" in first["pattern"].get("Regex", "")
             and [x["type"] for x in (normal or {}).get("normalizers", [])] == [
                 "NFC", "Replace", "Lowercase"])
    return "drop" if drops else None


class TextEncoder:
    """Encodes texts with one tokenizer; without begin, end or added special tokens."""

    def __init__(self, tokenizer_json: str, memo_words: int = MEMO_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.specials = [x["content"] for x in spec.get("added_tokens", [])]
        self.rule = _word_rule(spec)
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {"": b""} if self.rule == "drop" else {}
        self.marks = {x: self._whole(x) for x in ",.\n"}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """The ids of a word of letters, which the split rule leaves in one piece."""
        if self.rule == "drop":
            word, space = word.lower(), ""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [x.id for x in self.model.tokenize(space + word)]).tobytes()

    def _new_word(self, word: str) -> bytes:
        """The ids of a word not in the memo, with the space or line break before it."""
        memo, body, mark = self.memo, word, b""
        if word[-1] in ",." and word[-2:-1].isalnum():
            body, mark = word[:-1], self.marks[word[-1]]
        ids = memo.get(body)
        if ids is not None:
            body = word
        elif (bare := body.removeprefix("\n")).isalpha() and max(bare) < SETTLED and "İ" not in bare:
            ids = (self._letters(bare, SPACE) if bare is body or len(bare) == len(body)
                   else self.marks["\n"] + self._letters(bare, ""))
        else:
            ids = self._whole(body if body[0] == "\n" else " " + body)
        if len(memo) < self.memo_words and len(word) <= LONG_WORD:
            memo[body] = ids + mark if body is word else ids
        return ids + mark

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers in the machine's byte order."""
        if self.rule is None or any(x in text for x in self.specials):
            return self._whole(text)
        if self.rule == "drop":
            first, words = "", text.replace("\n", " ").split(" ")
        else:
            # A line's first word carries the line break as other words carry their space.
            first, *words = text.replace("\n", " \n").split(" ")
            if "" in words or first[-1:].isspace():
                return self._whole(text)
        found = list(map(self.memo.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    if self.rule == "keep" and (word[-1].isspace() or word.lstrip("\n")[:1].isspace()):
                        return self._whole(text)
                    found[i] = self._new_word(word)
        return (self._whole(first) if first else b"") + b"".join(found)


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for a tokenizer, kept with its words from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def encode_column(column: pa.Array, tokenizer_json: str):
    """The encoded ids of each text of an Arrow column, one text at a time; null is empty."""
    one = encoder(tokenizer_json).encode
    return (one(text.as_py() or "") for text in column)
