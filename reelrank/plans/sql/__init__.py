"""DuckDB statements stating what each query returns, used as test oracles.

Each file holds one statement over views named after the tables
(movies, ratings, ...). ``{stop_words}`` stands for the quoted stop list.
"""

from __future__ import annotations

from importlib import resources

from reelrank.functions.text import ENGLISH_STOP_WORDS


def stop_word_list() -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


def statement(name: str) -> str:
    """The oracle statement ``<name>.sql``, with the stop list filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{stop_words}", stop_word_list())


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
