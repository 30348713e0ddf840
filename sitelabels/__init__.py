"""Map-label reports over environmental laboratory results, built on Spark.

The package turns a site database's sample, test and result tables into
wide, map-ready label tables: one row per sample (or per sample and
fraction, or per location, date and depth) with the analytes of that
sample in numbered slots, each slot carrying the analyte name, the
formatted result label, the value, the screening level and detection and
exceedance flags.

Layers, each a set of ``DataFrame -> DataFrame`` functions:

* :mod:`sitelabels.functions` -- column expressions (code normalisation,
  number and label text, padding, depth and date text);
* :mod:`sitelabels.sources` -- reading and normalising the base tables,
  and storing label tables;
* :mod:`sitelabels.operators` -- selection, joins, screening, slot
  numbering, padding, placeholders and the slot pivot;
* :mod:`sitelabels.plans` -- the four label reports, the request batch
  and the named jobs that run them over a folder of tables.
"""

from sitelabels.spec import ReportSpec

__all__ = ["ReportSpec"]
