"""A lexicon trie that also finds misspelled terms.

The trie is intersected with the Levenshtein automata of all its terms at
once: a state is the set of trie nodes a prefix can have reached, each with
the edits spent so far. States and their transitions are built when a word
first needs them and then shared by all words, so most words are ruled out
after two or three steps.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Common insults (English, German, French, Spanish); terms of a corpus's own are learned from labels.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "creep", "cretin", "dickhead", "disgusting", "dumbass", "filth",
    "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lowlife", "moron", "pathetic", "pig", "retard", "scum",
    "slut", "stupid", "trash", "useless", "vermin", "whore", "worthless",
    "abschaum", "arschloch", "depp", "dreckskerl", "dummkopf", "idiotisch", "schlampe", "trottel", "vollidiot",
    "abruti", "connard", "connasse", "crétin", "imbécile", "ordure", "salope", "débile",
    "basura", "cabrón", "escoria", "estúpido", "gilipollas", "imbécil", "inútil", "pendejo",
)


def edits_allowed(term: str, stem: bool = False) -> int:
    """Edits at which a word still counts as a misspelling of the term, or as beginning with one of the stem."""
    return 0 if len(term) < 5 + stem else 1 if len(term) < 9 else 2


class FuzzyTrie:
    """Finds words within the allowed edits of a term, and words that begin with a misspelled stem.

    An edit inserts, drops or replaces a letter or swaps two neighbours, anywhere in the word. The last
    letter of a stem must be right: else any word that begins like it would do.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # edits allowed to a term that ends at the node
        self.stems = [-1]  # the same for stems
        self.below = [-1]  # the most allowed to any term or stem at or below it
        for ends, listed in ((self.allowed, terms), (self.stems, stems)):
            for term in sorted(set(listed)):
                edits, node = edits_allowed(term, ends is self.stems), 0
                self.below[0] = max(self.below[0], edits)
                for char in term:
                    if char not in self.children[node]:
                        self.children[node][char] = len(self.children)
                        self.children.append({})
                        for column in (self.allowed, self.stems, self.below):
                            column.append(-1)
                    node = self.children[node][char]
                    self.below[node] = max(self.below[node], edits)
                ends[node] = edits
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.items: list[frozenset] = []
        self.accepts: list[bool] = []
        self.dead = self._state({})
        self.begun = self._state({(-1, ""): 0})  # a stem was found: whatever follows, the word is a hit
        self.accepts[self.begun] = True
        self.start = self._state({(0, ""): 0})

    def _state(self, reached: dict[tuple[int, str], int]) -> int:
        """The state of trie nodes (with a letter still owed by a swap) and their edits, dropped letters included."""
        todo = list(reached.items())
        while todo:
            (node, owed), edits = todo.pop()
            if not owed and node >= 0:
                for child in self.children[node].values():
                    if edits + 1 <= self.below[child] and edits + 1 < reached.get((child, ""), 99):
                        reached[child, ""] = edits + 1
                        todo.append(((child, ""), edits + 1))
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.items)
            self.items.append(key)
            self.steps.append({})
            self.accepts.append(any(not owed and node >= 0 and edits <= self.allowed[node] for (node, owed), edits in key))
        return self.states[key]

    def _step(self, state: int, char: str) -> int:
        reached: dict[tuple[int, str], int] = {}

        def add(node: int, owed: str, edits: int) -> None:
            if edits <= self.below[node] and edits < reached.get((node, owed), 99):
                reached[node, owed] = edits

        for (node, owed), edits in self.items[state]:
            if owed:
                if owed == char:
                    if edits <= self.stems[node]:
                        return self.begun
                    add(node, "", edits)
                continue
            add(node, "", edits + 1)
            for letter, child in self.children[node].items():
                if letter == char and edits <= self.stems[child]:
                    return self.begun
                add(child, "", edits + (letter != char))
                if char in self.children[child]:
                    add(self.children[child][char], letter, edits + 1)
        return self._state(reached)

    def matches(self, word: str) -> bool:
        state = self.start
        for char in word:
            if state in (self.dead, self.begun):
                break
            following = self.steps[state].get(char)
            if following is None:
                following = self.steps[state][char] = self._step(state, char)
            state = following
        return self.accepts[state]
