-- uses: hourly_financial_impact_corrected
FROM hourly_financial_impact_corrected
