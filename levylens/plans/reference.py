"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

The ``<query>.sql`` files sit beside the job modules of this package; each
reads the input tables as views named after them.
Files starting with ``_`` are shared fragments: ``{panel}`` is the decomposed
parcel-year panel, ``{sums_place}`` and ``{sums_county}`` the scenario sums per
municipality and for the county, ``{sums_place_year}`` those of every year, ``{worksheets}`` the cleaned worksheet rows,
their keys, tokens and the crosswalk, ``{project_ids}`` each parcel's project id
``{register_pins}`` the parcels named in the incentive register, ``{place_rows}``
the cohort's rows with their municipality, ``{cohort}`` the cohort's pins, ``{pin_directory}`` the searchable parcel directory and ``{prop_type}`` the property type
of ``class_num``.
"""

from __future__ import annotations

from importlib import resources

COUNTY_ROWS = (", ('noCommercInc', nocom), ('noIndustInc', noind), ('noC6', noc6), ('noC7', noc7), "
               "('noC8', noc8)")


def _fragment(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _sums(group: str) -> str:
    text = _fragment("_scenario_sums.sql")
    parts = {
        "{group_cols}": f"{group}," if group else "",
        "{where}": " AND ".join((["year = 2023"] if "year" not in group else []) + (["place <> 'Unincorporated'"] if group else [])),
        "{group_by}": f"GROUP BY {group}" if group else "",
        "{county_rows}": "" if group else COUNTY_ROWS,
    }
    for key, value in parts.items():
        text = text.replace(key, value)
    return text


def reference_sql() -> dict[str, str]:
    # Fragments that embed others come first, so the inner placeholders are filled after them.
    pieces = {"{project_ids}": _fragment("_project_ids.sql"), "{register_pins}": _fragment("_register_pins.sql"),
              "{place_rows}": _fragment("_place_rows.sql"), "{pin_directory}": _fragment("_pin_directory.sql"),
              "{cohort}": _fragment("_cohort.sql"), "{prop_type}": _fragment("_prop_type.sql").strip(),
              "{panel}": _fragment("_panel.sql"), "{sums_place}": _sums("place"), "{sums_county}": _sums(""),
              "{sums_place_year}": _sums("year, place"),
              "{worksheets}": _fragment("_worksheets.sql")}
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            text = entry.read_text()
            for key, value in pieces.items():
                text = text.replace(key, value)
            out[entry.name[:-4]] = text
    return dict(sorted(out.items()))
