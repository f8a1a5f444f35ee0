SELECT id, company_id, churned_at, business_name, company_name, cnpj, country_id,
    initials AS country_initials
FROM contracts
LEFT JOIN code_lists ON code_id = country_id AND kind = 'country'
