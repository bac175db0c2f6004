"""MLlib models of the procurement data: late delivery, cost overrun and landed cost."""
