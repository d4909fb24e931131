"""A generalised suffix automaton for n-gram matching over sequences of word ids."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous subsequence of the indexed sequences (Blumer et al., 1985).

    Each sequence has its own n-gram size. `windows_in` finds every occurrence of those n-grams in a
    stream of words, in time linear in the stream length plus the number of matches.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], ngram_sizes: Sequence[int]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

        # A state has one substring per length in its range, so (state, size) identifies an n-gram.
        self._windows: dict[int, dict[int, set[int]]] = {}
        for sequence_id, (sequence, ngram_size) in enumerate(
            zip(sequences, ngram_sizes)
        ):
            for state in self._window_states(sequence, ngram_size):
                self._windows.setdefault(state, {}).setdefault(ngram_size, set()).add(
                    sequence_id
                )

        # Output links: the nearest state with n-grams on each suffix link chain, or 0 if none.
        self._reporting = [0] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            parent_output = self._reporting[self._link[state]]
            self._reporting[state] = state if state in self._windows else parent_output

    def _add_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _solid_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is `state`'s plus `word`, cloning if needed."""
        target = self._next[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            max_length, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self._next[state]:
            return self._solid_successor(state, word)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_successor(state, word)
        return new_state

    def _window_states(self, sequence: Sequence[int], ngram_size: int) -> Iterator[int]:
        state = 0
        for n_read, word in enumerate(sequence, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= ngram_size:
                state = self._link[state]
            if n_read >= ngram_size:
                yield state

    def windows_in(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield (end offset, n-gram size, longest match length there, sequence ids) per match."""
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self._next[state]:
                state = self._link[state]
                match_length = self._longest[state]
            if word in self._next[state]:
                state = self._next[state][word]
                match_length = match_length + 1
            output_state = self._reporting[state]
            while output_state:
                for ngram_size, sequence_ids in self._windows[output_state].items():
                    if ngram_size <= match_length:
                        yield end, ngram_size, match_length, sequence_ids
                output_state = self._reporting[self._link[output_state]]
