"""Report parameters."""

from __future__ import annotations

from dataclasses import dataclass, replace

from sitelabels.functions.codes import norm_text, norm_unit, parse_list


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of one label report.

    ``facility`` and ``tasks`` of ``None`` select every site and every
    sampling event. ``tasks`` and ``params`` are pipe-delimited lists, as a
    caller types them; case and surrounding blanks do not matter.

    ``t_or_d``: ``'T'`` keeps total results, any other value dissolved ones
    (fraction report). ``show_detects_only``: ``'y'`` keeps detections,
    ``'n'`` detections and non-detects (detects-and-non-detects report).
    ``show_unvalidated``: ``'n'`` labels unvalidated all-non-detect samples
    ``'Data not yet available'``. ``legacy`` reproduces the old system's
    answers where they differ. ``max_slots`` fixes the slot count and skips
    the action that counts it; a slot beyond it fails the job.
    """

    group: str | None = None
    units: str = "ug/l"
    screening_level: str | None = None
    coord_type: str | None = None
    facility: int | None = None
    tasks: str | None = None
    params: str | None = None
    t_or_d: str = "T"
    show_detects_only: str = "y"
    show_unvalidated: str = "y"
    legacy: bool = False
    max_slots: int | None = None

    @property
    def group_code(self) -> str | None:
        return norm_text(self.group)

    @property
    def unit(self) -> str:
        return norm_unit(self.units)

    @property
    def level_set(self) -> str | None:
        return norm_text(self.screening_level)

    @property
    def coord_code(self) -> str | None:
        return norm_text(self.coord_type)

    @property
    def task_list(self) -> list[str] | None:
        return parse_list(self.tasks)

    @property
    def dissolved(self) -> bool:
        return norm_text(self.t_or_d) != "T"

    @property
    def detects_only(self) -> bool:
        return (self.show_detects_only or "").strip().lower() != "n"

    @property
    def hide_unvalidated(self) -> bool:
        return (self.show_unvalidated or "").strip().lower() == "n"

    def with_(self, **changes) -> "ReportSpec":
        return replace(self, **changes)


# Parameter sets of the four reports as the site team runs them.
GW_VOLATILES = ReportSpec(group="gw volatiles", units="ug/l", screening_level="sl-gw-2015", coord_type="SP-III-FT")
GW_PAHS_DISSOLVED = ReportSpec(
    group="gw alkylated PAHs", units="ug/l", screening_level="sl-gw-2015", coord_type="SP-III-FT", t_or_d="D"
)
AIR_BTEX = ReportSpec(
    group="air BTEX and naphthalene", units="ug/m3", screening_level="sl-air-residential", coord_type="SP-III-FT"
)
