"""A Spark data lake of daily stock-index portfolios.

Pages from a portfolio service are ingested into a raw layer of daily snapshots, which is refined into a
catalog table with rolling weight metrics and share-class totals. Audits and analytics read both layers.
"""
