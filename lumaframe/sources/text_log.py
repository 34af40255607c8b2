"""An append-only text log with a bounded write cost per line, on any file system."""

from lumaframe.location import Location

# Approximate upper bound on the bytes written per appended line on an object store.
PART_BYTES = 32 << 10


class TextLog:
    """A log stored as one file if the file system supports appends, or as part files otherwise.

    Each part file contains whole lines and is named after its starting byte offset, so reading the
    parts in name order yields the full log. Appends are persisted immediately. Call ``cut`` before
    the first append.
    """

    def __init__(self, location: Location, part_bytes: int = PART_BYTES):
        self._location = location
        self._part_bytes = part_bytes
        self.size, self._last_part = 0, b""

    def cut(self, size: int) -> None:
        """Truncate the log to a previous ``size`` in bytes; 0 resets it."""
        if self._location.can_append:
            self._location.write_bytes(
                self._location.read_bytes(0, size) if size else b""
            )
        else:
            for name, length in self._location.sizes().items():
                bytes_to_keep = max(0, size - int(name.removesuffix(".txt")))
                part = self._location / name
                if bytes_to_keep < length:
                    part.write_bytes(part.read_bytes(0, bytes_to_keep))
        self.size, self._last_part = size, b""

    def append(self, *lines: str) -> None:
        if not (content := "".join(f"{line}\n" for line in lines).encode()):
            return
        if self._location.can_append:
            self._location.append_bytes(content)
        else:
            existing = (
                self._last_part if len(self._last_part) < self._part_bytes else b""
            )
            (self._location / f"{self.size - len(existing):016d}.txt").write_bytes(
                existing + content
            )
            self._last_part = existing + content
        self.size += len(content)
