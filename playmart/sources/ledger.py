"""A persistent log that assigns gap-free sequence numbers to names, such as batch or load names."""

from bisect import bisect_left

from playmart.folders import Folder


class Ledger:
    """An append-only log of marker files, numbered from 1.

    No operation lists all entries, so a streaming job can append millions.
    """

    def __init__(self, folder: Folder) -> None:
        self._by_number = folder / "by_number"
        self._names = folder / "names"

    def name(self, sequence_number: int) -> str | None:
        return next(iter((self._by_number / str(sequence_number)).children()), None)

    def last(self) -> int:
        """Return the highest sequence number, or 0 if the ledger is empty."""
        upper_bound = 1
        while self.name(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self.name(n),
            )
            - 1
        )

    def __contains__(self, name: str) -> bool:
        return self._names.is_marked(name) or self.name(self.last()) == name

    def add(self, name: str) -> int:
        """Append a new name and return its sequence number.

        An entry is a single marker file, so a crash cannot leave a partial entry. The next `add` indexes its name.
        """
        if last_number := self.last():
            self._names.mark(self.name(last_number))
        (self._by_number / str(last_number + 1)).mark(name)
        return last_number + 1
