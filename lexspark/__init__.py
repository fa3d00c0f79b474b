"""lexspark: lexicon analytics and loanword classification on Spark.

The library reads an XML dictionary dump into nested DataFrames, catalogs its
loanwords by donor language, builds character n-gram TF-IDF features, trains
and evaluates class-weighted linear classifiers, scores words in batches or as
a stream, and labels free text to attach curated recommendations.

Every step is a DataFrame -> DataFrame operator; see ``lexspark.plans.jobs``
for the end-to-end jobs that wire them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
