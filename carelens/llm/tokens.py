"""Token ids of whole texts by a ``tokenizers`` file, with each distinct word encoded once.

Holds for tokenizers that drop white space before merging: there no token
reaches over a space, so a text's ids are its words' ids in a row. The file's own
normalizer, split pattern and merges are used; what is spared is encoding the
same word or piece again. Ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

from carelens.llm.memo import Memo

#: Up to here (Latin, Greek, Cyrillic), all Unicode versions agree on what is a letter or number.
_SETTLED = "\u052f"


class WordEncoder:
    """Encodes texts word by word with a tokenizer file, remembering words within a bound.

    The file must split with a pattern of which only the matches are kept, none of
    them white space, and then map bytes to characters; others raise ValueError.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = (json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            [step["type"] for step in steps] != ["Split", "ByteLevel"]
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
            or steps[1]["add_prefix_space"]
            or steps[1]["use_regex"]
            or self.tokenizer.pre_tokenizer.pre_tokenize_str(" \t\r\n")
        ):
            raise ValueError(f"{path} doesn't drop white space, so its tokens can reach over word ends")
        self._split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self._normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        printable = "".join(c for c in map(chr, range(33, 256)) if c.isprintable())
        self._only_lowers = self._normalize(printable) == printable.lower()
        letters = "".join(filter(str.isalpha, printable))
        # Whether a plain word is one piece: then neither special tokens nor the split pattern need a look.
        self._letters_stay_whole = (
            self._only_lowers
            and self._split(letters.lower()) == [letters.lower()]
            and not any(token.strip(".,").isalpha() or not token.strip(".,") for token in special)
        )
        # The characters that stand for the bytes of Latin-1 text, as the library names them.
        self._byte_names = {
            byte: name for c in map(chr, range(256)) for byte, name in zip(c.encode(), self._bytes.pre_tokenize_str(c)[0][0])
        }
        self._pieces = Memo(self._encode_piece, limit=500_000)
        self._words = Memo(self._encode_word, limit=800_000)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text, without begin or end tokens."""
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def _encode_word(self, word: str) -> bytes:
        if self._letters_stay_whole and word and max(word) <= "ÿ":
            if word.isalpha():
                return self._pieces[word.lower()]
            if word[-1] in ".," and word[:-1].isalpha():
                return self._pieces[word[:-1].lower()] + self._pieces[word[-1]]
        if self._special(word) or max(word, default="") > _SETTLED:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        latin = self._only_lowers and word.isprintable() and max(word, default="") <= "ÿ"
        plain = word.lower() if latin else self._normalize(word)
        return b"".join(map(self._pieces.__getitem__, self._split(plain)))

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            latin = max(piece) <= "ÿ"
            named = piece.encode().decode("latin-1").translate(self._byte_names) if latin else None
            piece = named or self._bytes.pre_tokenize_str(piece)[0][0]
        return array("I", [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()


@lru_cache(maxsize=2)
def load_word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, once per worker process."""
    return WordEncoder(path)
