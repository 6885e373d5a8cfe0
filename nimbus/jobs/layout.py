"""Where one deployment keeps its layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Folders of every layer under one base URI."""

    base: str

    def _at(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def landing(self) -> str:
        return self._at("landing/current")

    @property
    def forecast_landing(self) -> str:
        return self._at("landing/forecast")

    @property
    def raw(self) -> str:
        return self._at("raw/current")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine/current")

    @property
    def forecast_quarantine(self) -> str:
        return self._at("quarantine/forecast")

    @property
    def trusted(self) -> str:
        return self._at("trusted/current")

    @property
    def history(self) -> str:
        return self._at("trusted/forecast_history")

    @property
    def refined(self) -> str:
        return self._at("refined")

    @property
    def exports(self) -> str:
        return self._at("exports")

    def checkpoint(self, name: str) -> str:
        return self._at(f"_checkpoints/{name}")

    def table(self, name: str) -> str:
        return self._at(f"tables/{name}")
