"""DataFrame -> DataFrame operators.

zones (catalog tables and grid covers), enrich (cells, zone lookups, flags),
features, baseline, scoring, evaluation, reports, sequence (block-stitched ordered
pairs and runs), movement, episodes, activity, quality, routes, maplayers,
clusters and learning.
"""
