"""Column expressions shared by the operators: text normalisation,
tokenisation, feature hashing and quote-aware field splitting."""
