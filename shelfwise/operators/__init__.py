"""DataFrame-to-DataFrame operators: rating analytics, corpus statistics,
the two Naive Bayes classifiers, feed bookkeeping and upserts."""
