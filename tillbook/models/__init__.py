"""Models trained on valid sales.

Predictive models take a cutoff date and train only on sales before it, so later sales
can serve as a holdout set for evaluation.
"""
