"""A small, versioned JSON document that is updated atomically."""

import json

from tillhouse.files import HadoopFileSystem


class VersionPointer:
    """Tracks the current version as the highest-numbered JSON file in a folder.

    Spark cannot overwrite Parquet files it is reading, and an interrupted overwrite loses data. Data is therefore
    written to new folders first, then committed by updating the pointer. Assumes a single writer: if another
    writer has committed since the pointer was read, the update raises ``FileExistsError``.
    """

    def __init__(self, files: HadoopFileSystem, folder: str):
        self._files = files
        self.folder = folder
        versions = [
            int(name.removesuffix(".json"))
            for name in files.names(folder)
            if name.endswith(".json")
        ]
        self._number = max(versions, default=0)
        self.value: dict | None = (
            json.loads(files.read_text(self._file(self._number))) if versions else None
        )

    def move(self, value: dict) -> None:
        self._files.create_text(self._file(self._number + 1), json.dumps(value))
        self._number += 1
        self.value = value

    def obsolete_files(self) -> list[str]:
        paths = [f"{self.folder}/{name}" for name in self._files.names(self.folder)]
        return [path for path in paths if path < self._file(self._number)]

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
