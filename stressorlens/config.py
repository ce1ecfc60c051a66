"""Assessment settings and the fixed lookup values the cleaning rules depend on.

Every threshold of the assessment is a field of :class:`AssessmentConfig`; the
defaults are the screening method's published values.  The lookup values below
(pseudo-sites, analyte spellings, unit factors, plausibility bounds, catalogue
units) must stay exactly as written for the results to match the method.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Station codes used for field blanks and non-project placeholders, never real sites.
PSEUDO_SITES = ("FBLANK", "F.BLK", "000NONPJ")

# Survey codes of re-scored biological samples; dropped when an event is scored twice.
RESCORE_MARKER = "SMCR8"

# Sample-type screen (applied to the lower-cased sample type code): a row is kept when
# the type contains none of the excluded words and at least one of the accepted words.
SAMPLE_TYPE_EXCLUDED = ("dup", "qa", "blank")
SAMPLE_TYPE_ACCEPTED = ("grab", "integrated", "not recorded", "split", "fieldsp")

# Raw lab-chemistry spellings mapped to catalogue names, per feed.
ALGAE_SPELLINGS = {
    "Ash Free Dry Mass": "AFDM_Algae",
    "Ash Free Dry Mass, Total": "AFDM_Algae",
    "AFDM_Algae, Particulate": "AFDM_Algae",
    "AFDM_Algae, Total": "AFDM_Algae",
    "Chlorophyll a": "Chlorophyll a",
    "Chlorophyll a, Total": "Chlorophyll a",
    "Chlorophyll a, Particulate": "Chlorophyll a",
    "Chlorophyll a, Not Recorded": "Chlorophyll a",
}
ION_SPELLINGS = {
    "Chloride": "Chloride",
    "Chloride, Dissolved": "Chloride",
    "Chloride, Not Recorded": "Chloride",
    "Chloride, Total": "Chloride",
    "Sulfate": "Sulfate",
    "Sulfate, Dissolved": "Sulfate",
    "Sulfate, Not Recorded": "Sulfate",
    "Sulfate, Total": "Sulfate",
    "Dissolved Solids": "Total Dissolved Solids",
    "Total Dissolved Solids": "Total Dissolved Solids",
    "Total Dissolved Solids, Dissolved": "Total Dissolved Solids",
    "Total Dissolved Solids, Total": "Total Dissolved Solids",
    "Total Dissolved Solids, Fixed": "Total Dissolved Solids",
}
FIELD_SPELLINGS = {
    "SpecificConductivity": "SpecificConductivity",
    "SpecificConductivity, Not Recorded": "SpecificConductivity",
    "SpecificConductivity, Dissolved": "SpecificConductivity",
    "SpecificConductivity, Total": "SpecificConductivity",
    "ElectricalConductivity": "SpecificConductivity",
    "ElectricalConductivity, Total": "SpecificConductivity",
    "Oxygen, Dissolved, Not Recorded": "Dissolved Oxygen",
    "Oxygen, Dissolved, Dissolved": "Dissolved Oxygen",
    "Oxygen, Dissolved, Total": "Dissolved Oxygen",
    "Temperature": "Temperature",
    "Temperature, Total": "Temperature",
}
# Field-survey meter readings accepted as a fallback for field chemistry.
FALLBACK_FIELD_SPELLINGS = {
    "SpecificConductivity": "SpecificConductivity",
    "Oxygen, Dissolved": "Dissolved Oxygen",
    "Temperature": "Temperature",
}

# Area units of algal biomass: result * multiplier / divisor gives g/m2.
ALGAE_UNIT_FACTORS = {
    "mg/m2": (1.0, 1000.0),
    "ug/cm2": (1.0, 100.0),
    "mg/cm2": (10.0, 1.0),
    "g/m2": (1.0, 1.0),
}
# Chlorophyll is reported in ug/cm2: g/m2 * 100.
CHLOROPHYLL_FROM_G_M2 = 100.0

# Physical-habitat metrics used as stressors.
HABITAT_METRICS = ("XCMG", "PCT_SAFN", "H_SubNat", "H_AqHab", "Ev_FlowHab")

# Plausibility bounds applied after averaging: (analyte, lowest kept, highest kept).
PLAUSIBLE_BOUNDS = (
    ("Temperature", None, 40.0),
    ("Dissolved Oxygen", None, 20.0),
    ("Phosphorus as P", None, 3.0),
    ("SpecificConductivity", 10.0, 20000.0),
)

# Reporting unit of each catalogue analyte, assigned from the analyte name alone.
ANALYTE_UNITS = {
    "Chloride": "mg/L",
    "Sulfate": "mg/L",
    "Total Dissolved Solids": "mg/L",
    "Dissolved Oxygen": "mg/L",
    "Nitrogen,Total": "mg/L",
    "Phosphorus as P": "mg/L",
    "SpecificConductivity": "uS/cm",
    "AFDM_Algae": "g/m2",
    "Chlorophyll a": "ug/cm2",
    "Temperature": "deg C",
    "Ev_FlowHab": "none",
    "H_AqHab": "none",
    "H_SubNat": "none",
    "PCT_SAFN": "%",
    "XCMG": "%",
}

# Stressor modules, in report order, with their display labels.
MODULES = ("Conductivity", "Eutrophication", "Habitat", "Temperature")
MODULE_LABELS = {
    "Conductivity": "Elevated Conductivity",
    "Eutrophication": "Eutrophication",
    "Habitat": "Altered Habitat",
    "Temperature": "Elevated Temperature",
}

# Line-of-evidence names.
LOE_SCO = "Spatial Co-Occurrence"
LOE_RCC = "Reference Condition"
LOE_SR = "Stressor Response"

# Web Mercator sphere radius (metres).
MERCATOR_RADIUS = 6378137.0


@dataclass(frozen=True)
class AssessmentConfig:
    """Thresholds of one assessment run; defaults are the method's values."""

    min_prob: float = 0.5
    """Taxa with a lower capture probability do not enter a site's profile."""
    max_bc: float = 0.1
    """Largest Bray-Curtis distance of a comparator site."""
    threshold_mode: str = "default"
    """'default' compares scores with ``reference_cut``; 'scape' with the reach's qt10."""
    target_class: str | None = None
    """Keep only targets of this channel class."""
    reference_cut: float = 0.79
    """Biological score at or above which a site is in reference condition."""
    min_quantile_n: int = 5
    """Co-occurrence and reference lines need more than ``min_quantile_n - 1`` values."""
    min_model_n: int = 10
    """Stressor-response models need at least this many comparator values."""
    max_model_p: float = 0.1
    """A model slope with a larger p-value gives no evidence."""
    prob_supporting: float = 0.6
    prob_indeterminate: float = 0.4
    min_passing_lines: int = 2
    """A module is 'Passing CSCI' only when more lines than this minus one say so."""
    quality_cuts: tuple = field(default=((0.05, "Great"), (0.1, "Good"), (0.2, "Mediocre")))
    """Comparator quality bands by distance; larger distances are 'Poor'."""
    comparator_sample_cut: int = 50
    """Below this many comparator samples, comparator monitoring priority is 'Moderate'."""

    def __post_init__(self):
        if self.threshold_mode not in ("default", "scape"):
            raise ValueError(f"threshold_mode must be 'default' or 'scape', not {self.threshold_mode!r}")
        if not 0.0 <= self.max_bc < 1.0:
            raise ValueError("max_bc must lie in [0, 1)")
