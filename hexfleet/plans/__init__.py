"""Jobs: one function per query, each taking (spark, data_dir) and returning a DataFrame.

* ``detection``  catalog tables, grid covers, enrichment, features, baselines,
  scoring, the published detection run, export and incremental upserts.
* ``reports``    evaluation against labels, decision summaries, movement,
  episodes, activity and data-quality reports.
* ``publishing`` map layers, the clean ping store, upload ingest, dispatch routes.
* ``models``     dwell hotspot clusters, the day classifier, isolation forest scores.
"""
