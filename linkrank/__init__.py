"""linkrank: link analysis of large directed follower graphs on Spark.

The package builds adjacency lists, ranks and bands nodes by degree, grows a
set of seed accounts into a focused subgraph and scores that subgraph's nodes
as hubs and authorities (Kleinberg's HITS). Every step is a DataFrame
transformation, so Catalyst plans it and the work runs on the executors.

Layout:

* ``functions``: column expressions (line parsing, rendering, rounding, bands);
* ``sources``: table loaders, text scans and text sinks;
* ``operators``: DataFrame-to-DataFrame graph operators;
* ``plans``: whole jobs over a folder of tables, returning DataFrames;
* ``streaming``: continuously maintained edge tables and degree counts.
"""
