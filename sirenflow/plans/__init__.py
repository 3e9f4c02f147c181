"""Jobs of (spark, lake folder) composing the operators, each with reference SQL where its result can be stated."""
