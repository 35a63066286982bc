"""Batch byte-pair encoding (BPE) using a depth-first traversal of a word trie.

Dropping the last token of an encoding yields the encoding of the remaining prefix, so only the last
token of each prefix needs to be stored. It is the unique token that ends at that position and does
not merge with the last token of the preceding prefix (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). It is computed once per trie node and reused for all words with that prefix.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

_WORD_END_MARKERS = ""
_BRANCH_SYMBOLS = 3
_PAIR_CACHE_SIZE = 1 << 18


class TrieEncoder:
    """BPE encoder for ranked ``merges``. ``word_end_suffix`` marks the last symbol of a word."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end_suffix: str,
    ) -> None:
        self._word_end = word_end_suffix
        self._n_ids = max(vocabulary.values()) + 1
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._tokens = {
            text: token
            for text, token in vocabulary.items()
            if text[1:] in ("", word_end_suffix)
        }
        for rank, (left, right) in enumerate(merges):
            pair = self._tokens.get(left), self._tokens.get(right)
            if None not in pair and self._stay_apart(*pair, until=rank):
                self._tokens[left + right] = vocabulary[left + right]
                self._origins[vocabulary[left + right]] = (rank, *pair)
        token_texts = {text.removesuffix(word_end_suffix) for text in self._tokens}
        self._beginnings = {
            text[:size] for text in token_texts for size in range(len(text) + 1)
        }
        self._compatible: dict[int, bool] = {}
        self._endings: dict[str, tuple[tuple[int, int], ...]] = {}

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens, latest first, and checks each boundary pair.
        """
        base_origin = (-1, 0, 0)
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_tail = self._origins.get(left, base_origin)
            right_rank, right_head, _ = self._origins.get(right, base_origin)
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the boundary merge wins a tie.
                right, until = right_head, right_rank + 1
            else:
                return True
        return False

    def _tokens_ending(self, state: str) -> tuple[tuple[int, int], ...]:
        """Return ``(token, symbol count)`` for each token that ends ``state``, longest first."""
        if state not in self._endings:
            size = len(state.removesuffix(self._word_end))
            suffix_tokens = self._tokens_ending(state[1:]) if size > 1 else ()
            if state in self._tokens:
                suffix_tokens = ((self._tokens[state], size), *suffix_tokens)
            self._endings[state] = suffix_tokens
        return self._endings[state]

    def _last_token(self, state: str, path: list[tuple[int, int]]) -> tuple[int, int]:
        """Return the last token and its size for the prefix one symbol longer than ``path``."""
        for candidate in self._endings.get(state) or self._tokens_ending(state):
            token, size = candidate
            if size > len(path):
                return candidate
            is_compatible = self._compatible.get(
                pair_key := path[-size][0] * self._n_ids + token
            )
            if is_compatible is None:
                is_compatible = self._compatible[pair_key] = self._stay_apart(
                    path[-size][0], token
                )
            if is_compatible:
                return candidate
        raise ValueError("The vocabulary lacks a symbol of the text.")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word and its token ids, with one trie branch in memory at a time."""
        for _, branch_words in groupby(
            sorted(words), itemgetter(slice(_BRANCH_SYMBOLS))
        ):
            root: dict = {}
            for word in branch_words:
                node = root
                for symbol in word:
                    node = node.get(symbol) or node.setdefault(symbol, {})
                node[_WORD_END_MARKERS] = word
            yield from self._walk(root)
            if len(self._compatible) > _PAIR_CACHE_SIZE:
                self._compatible.clear()

    def _walk(self, root: dict) -> Iterator[tuple[str, list[int]]]:
        """Traverse the trie depth-first, yielding each word and its token ids.

        A node's state is the longest suffix of its prefix that is also a prefix of some token.
        """
        path: list[tuple[int, int]] = []
        stack = [(0, symbol, node) for symbol, node in root.items()]
        while stack:
            depth, state, node = stack.pop()
            del path[depth:]
            while state not in self._beginnings:
                state = state[1:]
            if word := node.pop(_WORD_END_MARKERS, None):
                token, n_covered = self._last_token(state + self._word_end, path)
                tokens = [token]
                while n_covered <= depth:
                    token, size = path[-n_covered]
                    tokens.append(token)
                    n_covered += size
                yield word, tokens[::-1]
            if node:
                path.append(self._last_token(state, path))
                for symbol, child in node.items():
                    stack.append((depth + 1, state + symbol, child))
