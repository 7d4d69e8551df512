"""Jobs and analyses over the appraisal roll, each a plain function of (spark, root)."""
