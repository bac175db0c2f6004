"""supplyscope: procurement analytics as Spark DataFrame jobs.

From an order extract, a supplier table, a material table, stock counts and a
log of what-if sourcing questions, the package derives order facts, supplier
scorecards, demand forecasts, stock alerts, sourcing plans and MLlib models,
all as lazy DataFrame plans that Catalyst optimises and Spark distributes.

Layout:
  sources    declared schemas, table readers, CSV round trip, catalog publishing
  functions  column expressions shared by the jobs (calendar lookups, rounding)
  operators  DataFrame-in, DataFrame-out building blocks
  models     MLlib feature sets, splits, training and scoring
  explain    tree-path Shapley attributions for the delay forest
  streaming  incremental order feed and continuously maintained reports
  plans      jobs of (spark, data_dir) that read the tables and run the operators
"""

__version__ = "0.1.0"
