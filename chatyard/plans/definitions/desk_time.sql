timezone('America/New_York', timezone('UTC', $value))
