"""vigil: data-quality monitoring on Spark.

Quality rules are measured by external runners and land in ``rule_results``.
This package turns those measurements into daily alerts:

* the *digest* of rules that partly failed yesterday, per business domain;
* *rate spikes*, where invalid percentages moved far from their week, month,
  quarter and half-year baselines;
* *volume spikes*, where a table's checked row count rose above its weekly and
  three-month averages;

and routes each alert to the owners listed in ``data_owners`` by writing one
row per message to an outbox table.  Everything is a lazy DataFrame plan; no
rows pass through the Python driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
