"""Writable copies of a warehouse that isolate experiments from production."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.files import HadoopFileSystem, OwnFolder
from tillhouse.session import map_concurrently
from tillhouse.warehouse.layers import Warehouse
from tillhouse.warehouse.pointer import VersionPointer

_FORK = "fork"


class Sandbox:
    """A storage location with at most one active fork. Each fork is an independent warehouse with its own files.

    A replaced or dropped fork becomes unreachable immediately. Its files are deleted if this instance created them;
    forks left by earlier runs are listed by :meth:`obsolete_paths`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = HadoopFileSystem(spark, location)
        self._own_fork: OwnFolder | None = None

    def fork(self, production: Warehouse) -> Warehouse:
        """Replace the sandbox with a copy of every table in ``production``."""
        tables = production.tables()
        if not tables:
            raise FileNotFoundError(f"no tables at {production.location}")

        def copy_tables(fork: Warehouse) -> None:
            map_concurrently(
                self.spark,
                lambda table_id: fork.table(*table_id).copy_from(tables[table_id]),
                tables,
            )

        return self.replace(production.location, copy_tables)

    def replace(
        self, production_location: str, populate: Callable[[Warehouse], object]
    ) -> Warehouse:
        """Replace the sandbox with a warehouse that ``populate`` loads from the data at ``production_location``.

        If ``populate`` fails, the previous fork remains active.
        """
        self._refuse_overlap(production_location)
        folder = self._files.new_folder(self.location, _FORK)
        fork = Warehouse(self.spark, folder.location)
        populate(fork)
        self._switch_to(folder)
        return fork

    def open(self) -> Warehouse:
        """Return the current fork."""
        fork_name = self._current_fork()
        if fork_name is None:
            raise FileNotFoundError(f"no fork at {self.location}")
        return Warehouse(self.spark, f"{self.location}/{fork_name}")

    def drop(self) -> None:
        """Drop the current fork, if there is one."""
        if self._current_fork() is not None:
            self._switch_to(None)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of replaced, dropped or incomplete forks, for a retention job to delete."""
        forks = {
            name
            for name in self._files.names(self.location)
            if name.startswith(f"{_FORK}-")
        }
        return [
            f"{self.location}/{name}" for name in sorted(forks - {self._current_fork()})
        ]

    def _pointer(self) -> VersionPointer:
        return VersionPointer(self._files, f"{self.location}/versions")

    def _current_fork(self) -> str | None:
        return (self._pointer().value or {}).get(_FORK)

    def _switch_to(self, folder: OwnFolder | None) -> None:
        self._pointer().move({_FORK: folder and folder.name})
        if self._own_fork:
            self._own_fork.remove()
        self._own_fork = folder

    def _refuse_overlap(self, production_location: str) -> None:
        sandbox_prefix = self._files.canonical(self.location).rstrip("/") + "/"
        production_prefix = (
            HadoopFileSystem(self.spark, production_location)
            .canonical(production_location)
            .rstrip("/")
            + "/"
        )
        if sandbox_prefix.startswith(production_prefix) or production_prefix.startswith(
            sandbox_prefix
        ):
            raise ValueError(
                f"the sandbox {self.location} overlaps production at {production_location}"
            )
