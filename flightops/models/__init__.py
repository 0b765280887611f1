"""Models trained on historical flights. Predictive models also return the actual outcome for evaluation."""
