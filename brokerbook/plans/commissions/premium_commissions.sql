-- The credits that are commissions on premium.
SELECT * FROM commission_credits
WHERE credit_name IN ('CD_SP_Comision_Emision', 'CD_SP_Comision_Renovacion', 'CD_PT_Comision_Emision',
                      'CD_PT_Comision_Renovacion', 'CD_SP_Comision_Emision_USD', 'CD_SP_Comision_Renovacion_USD')
