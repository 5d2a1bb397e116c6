-- An aggregate: the mean of prices in millionths, rounded half away from zero to cents.
sign(sum(micros)) * ((abs(sum(micros)) + 5000 * count(micros)) // (10000 * count(micros))) / 100
